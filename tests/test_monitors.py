"""Tests for the anomaly monitors, using small ledgers with hand-computed expected results."""

from ledgerloom.queries import quality
from ledgerloom.schemas import DWH_TRANSACTIONS, DWH_WALLETS, MONITOR_RUNS
from tests.support import A, B, C, assert_result, at, make_date, transfer

SECONDS_PER_HOUR = 3600.0


def runs(*start_times: str) -> list[dict]:
    return [
        {"run_id": n, "started_at": at(time)} for n, time in enumerate(start_times, 1)
    ]


def test_registration_spike_is_flagged_against_constant_baseline(run):
    added_times = [None, at("01-01 06:00"), at("01-08 06:00"), at("01-08 06:01")]
    tables = {
        DWH_WALLETS: [
            {"id": n, "address": f"w{n}", "added_at": t}
            for n, t in enumerate(added_times)
        ],
        MONITOR_RUNS: runs(*(f"01-0{day} 06:00" for day in range(1, 9))),
    }
    assert_result(
        run(quality.volume_anomalies, tables),
        "run_id bigint, metric_value double, baseline_mean double, is_anomaly boolean",
        [*((n, 2.0, None, None) for n in range(1, 8)), (8, 3.0, 2.0, True)],
    )


def test_freshness_gap_is_fully_attributed_to_its_end_date(run):
    times = (
        "01-01 10:00",
        "01-01 10:00",
        "01-01 12:00",
        "01-03 01:00",
        "01-03 02:00",
        None,
    )
    ledger = [transfer(n, time=time) for n, time in enumerate(times)]
    assert_result(
        run(quality.freshness_anomalies, {DWH_TRANSACTIONS: ledger}),
        "bucket_date date, metric_value double",
        [
            (make_date("01-01"), 2 * SECONDS_PER_HOUR),
            (make_date("01-02"), None),
            (make_date("01-03"), 37 * SECONDS_PER_HOUR),
        ],
    )


def test_latest_event_age_increases_on_days_without_events(run):
    ledger = [transfer(1, time="03-28 10:00"), transfer(2, time="03-30 23:00")]
    age_hours_by_day = {"03-28": 14, "03-29": 38, "03-30": 1, "03-31": 25}
    assert_result(
        run(quality.event_freshness_anomalies, {DWH_TRANSACTIONS: ledger}),
        "bucket_date date, metric_value double",
        [
            (make_date(day), hours * SECONDS_PER_HOUR)
            for day, hours in age_hours_by_day.items()
        ],
    )


def test_column_profiles_skip_nulls_and_report_only_counts_for_empty_days(run):
    ledger = [
        transfer(1, value="0", receiver=""),
        transfer(2, value="2", receiver=None),
        transfer(3, value="4"),
        transfer(4, value=None),
        transfer(5, time="01-03 10:00"),
    ]
    metric_rows = run(
        quality.all_columns_anomalies, {DWH_TRANSACTIONS: ledger}
    ).collect()

    def get_profile(column: str, day: str) -> dict:
        matching_rows = (
            row
            for row in metric_rows
            if (row.column_name, row.bucket_date) == (column, make_date(day))
        )
        return {row.metric: row.metric_value for row in matching_rows}

    null_metrics = {"null_count": 1, "null_rate": 0.25}
    numeric_metrics = {"min": 0, "max": 4, "mean": 2, "stddev": 2, "zero_count": 1}
    string_metrics = {
        "min_length": 0,
        "max_length": 42,
        "mean_length": 28,
        "empty_count": 1,
    }
    assert get_profile("value_eth", "01-01") == null_metrics | numeric_metrics
    assert get_profile("to_address", "01-01") == null_metrics | string_metrics
    assert get_profile("is_error", "01-02") == {"null_count": 0, "null_rate": None}


def test_wallet_is_active_once_registered_with_loaded_transaction(run):
    added_times = {A.upper(): None, B: at("01-04"), C: at("01-01")}
    tables = {
        DWH_WALLETS: [
            {"id": n, "address": w, "added_at": added_times[w]}
            for n, w in enumerate(added_times)
        ],
        DWH_TRANSACTIONS: [
            transfer(1, A, loaded_at=at("01-03")),
            transfer(2, B, loaded_at=None),
        ],
        MONITOR_RUNS: runs("01-02", "01-03", "01-04"),
    }
    assert_result(
        run(quality.dimension_anomalies, tables),
        "run_id bigint, is_active boolean, metric_value double",
        [
            (1, True, 0),
            (1, False, 2),
            (2, True, 1),
            (2, False, 1),
            (3, True, 2),
            (3, False, 1),
        ],
    )
