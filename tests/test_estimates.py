"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import pytest

from ledgerloom.analytics.estimates import QUANTILES
from ledgerloom.queries import analytics
from ledgerloom.queries.snapshot_sql import STAGED
from tests.support import sort_rows, rows_of, run_sql

EXACT_DISTINCT_COUNTS = f"""
WITH {STAGED}, periods AS (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM staged)
SELECT grain, date_trunc(grain, transaction_timestamp)::DATE, count(*),
    count(DISTINCT wallet_address), count(DISTINCT from_address), count(DISTINCT to_address)
FROM periods WHERE transaction_timestamp IS NOT NULL GROUP BY 1, 2
"""
DAILY_VALUES = f"""
WITH {STAGED}, measured AS (
    SELECT transaction_timestamp::DATE AS day, unnest(['value_eth', 'gas_price']) AS measure,
        unnest([value_eth::VARCHAR::DOUBLE, gas_price::DOUBLE]) AS number
    FROM staged
)
SELECT day, measure, list(number) FROM measured
WHERE day IS NOT NULL AND number IS NOT NULL GROUP BY 1, 2
"""


@pytest.fixture(params=["sf0.1", "awkward"])
def snapshot(request, data_root, awkward_snapshot):
    return (
        awkward_snapshot
        if request.param == "awkward"
        else str(data_root / request.param)
    )


def test_approx_distinct_addresses_are_within_tolerance(spark, snapshot):
    approx_rows = rows_of(analytics.approx_active_addresses(spark, snapshot))
    exact_rows = sort_rows(run_sql(snapshot, EXACT_DISTINCT_COUNTS)[1])
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.03)


def test_approx_quantiles_are_within_rank_error(spark, snapshot):
    approx_rows = rows_of(analytics.approx_daily_quantiles(spark, snapshot))
    exact_rows = sort_rows(run_sql(snapshot, DAILY_VALUES)[1])
    for (day, measure, count, *estimates), (*key, values) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert [day, measure, count] == [*key, len(values)]
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.001) * count - 1
            )
