"""End-to-end job tests where each amount is valid but the total would overflow an amount column."""

from ledgerloom import schemas
from ledgerloom.queries.catalog import get_snapshot_queries
from tests.support import A, B, at, rows_of, transfer

HUGE_AMOUNT = 6 * 10**19
QUERIES = get_snapshot_queries()
# Wallet A receives a huge amount and sends it back. A third transfer, for wallet B, is not yet synced.
LEDGER = {
    schemas.DWH_WALLETS: [{"id": 1, "address": A}],
    schemas.DWH_TRANSACTIONS: [
        transfer(1, A, B, A, HUGE_AMOUNT),
        transfer(2, A, A, B, HUGE_AMOUNT),
    ],
    schemas.RAW_TRANSACTIONS: [
        transfer(3, B, B, B, HUGE_AMOUNT, doc_id="d3", fetched_at=at("01-04"))
    ],
    schemas.MONITOR_RUNS: [{"run_id": 1, "started_at": at("01-04")}],
}
FLOW_COLUMNS = "total_sent_eth", "total_received_eth", "net_balance_eth"


def test_sync_reports_exact_volume(run):
    report_df = run(QUERIES["fetch_and_sync_cycle"], LEDGER)
    columns = "total_transactions", "total_volume_eth", "avg_value_eth"
    assert rows_of(report_df, *columns) == [(3, 3 * HUGE_AMOUNT, HUGE_AMOUNT)]


def test_reload_rebuilds_marts_without_overflow_error(run):
    assert rows_of(run(QUERIES["reload_and_rebuild_marts"], LEDGER), *FLOW_COLUMNS) == [
        (HUGE_AMOUNT, HUGE_AMOUNT, 0)
    ]


def test_activity_stream_preserves_sent_and_received_totals(run):
    assert rows_of(run(QUERIES["stream_wallet_activity"], LEDGER), *FLOW_COLUMNS) == [
        (HUGE_AMOUNT, HUGE_AMOUNT, 0)
    ]


def test_all_monitors_pass_without_overflow_error(run):
    assert set(rows_of(run(QUERIES["anomaly_report"], LEDGER), "status")) == {("pass",)}
