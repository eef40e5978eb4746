"""Tests for data quality rules and anomaly monitors."""

import pytest
from ledgerloom.quality import monitors
from ledgerloom.quality.scoring import score_series
from ledgerloom.schemas import Table
from tests.support import at, create_df, rows_of, staged

METRIC_POINTS = Table(
    "points", {"series": "string", "step": "int", "metric_value": "double"}
)
BASELINE_VALUES = [100, 102, 98, 101, 99, 100, 100]


@pytest.fixture
def relations(spark):
    return {
        "child": spark.sql("select explode(array(1, 1, 2, 3, 3, null, null)) as key"),
        "parent": spark.sql("select * from values (1), (1), (9), (null) as t(id)"),
        "broken": spark.range(2).selectExpr("int(raise_error('unreadable')) as key"),
    }


def test_score_series_flags_anomalies_against_rolling_baseline(spark):
    cases = {
        "near": ([*BASELINE_VALUES, 103], False),
        "far": ([*BASELINE_VALUES, 160], True),
        "exactly three deviations": ([0.9, 0.9, 0.9, 1, 1.1, 1.1, 1.1, 1.3], False),
        "too few values": ([*BASELINE_VALUES[:6], None, 160], None),
        "values too long ago": ([*BASELINE_VALUES, *[None] * 8, 160], None),
        "no value": ([*BASELINE_VALUES, None], None),
        "constant": ([0.1] * 12, False),
        "off a constant": ([*[0.1] * 11, 0.1000001], True),
    }
    points = [
        {"series": name, "step": step, "metric_value": value}
        for name, (values, _) in cases.items()
        for step, value in enumerate(values, 1 - len(values))
    ]
    scored_df = score_series(
        create_df(spark, METRIC_POINTS, points), ["series"], ["step"]
    ).filter("step = 0")
    anomaly_flags = dict(rows_of(scored_df, "series", "is_anomaly"))
    assert anomaly_flags == {name: expected for name, (_, expected) in cases.items()}
