"""Tests for load and explorer feed audits against hand-computed results."""

from ledgerloom.queries import quality
from ledgerloom.schemas import (
    AMOUNT,
    DWH_TRANSACTIONS,
    EXPLORER_RESPONSES,
    RAW_TRANSACTIONS,
    RAW_WALLETS,
    SYNC_STATE,
    TIME,
)
from tests.support import (
    A,
    B,
    C,
    assert_result,
    at,
    item,
    make_date,
    response,
    transfer,
)


def page(response_id: int, start_block: int, size: int = 100, wallet: str = A) -> dict:
    """Build a page with one transfer per block from `start_block`. IDs determine fetch order."""
    items = [
        item(f"h{block}", blockNumber=str(block))
        for block in range(start_block, start_block + size)
    ]
    return response(response_id, items, wallet)


def test_raw_and_warehouse_reconciliation_reports_every_mismatch_type(run):
    def make_document(number: int, fetched_at: str = "03-01", **fields) -> dict:
        return transfer(
            number, doc_id=f"d{number}", fetched_at=at(fetched_at), **fields
        )

    tables = {
        RAW_TRANSACTIONS: [
            make_document(1, sender=A.upper(), is_error=None),
            make_document(2, value="2", gas_used=None),
            make_document(3, "03-10"),
            make_document(4, "03-11"),
            make_document(6, hash="h1", value="9"),
        ],
        DWH_TRANSACTIONS: [transfer(1), transfer(2), transfer(5)],
        SYNC_STATE: [{"state_id": "last_sync", "synced_at": at("03-10")}],
    }
    assert_result(
        run(quality.reconcile_raw_and_warehouse, tables),
        "hash string, finding string, doc_id string, id bigint, differing_columns string",
        [
            ("h2", "differs", "d2", 2, "value_eth,gas_used"),
            ("h3", "missed", "d3", None, None),
            ("h4", "pending", "d4", None, None),
            ("h5", "warehouse_only", None, 5, None),
        ],
    )


def test_late_arrival_audit_uses_first_load_per_hash(run):
    transactions = [
        transfer(1, loaded_at=at("01-01 10:01")),
        transfer(2, hash="h1", loaded_at=at("01-09")),
        transfer(3, value="7", loaded_at=at("01-02")),
        transfer(4, loaded_at=None),
    ]
    assert_result(
        run(quality.late_arrival_audit, {DWH_TRANSACTIONS: transactions}),
        "transaction_date date, transaction_count bigint, late_count bigint, "
        f"late_volume_eth {AMOUNT}, median_delay_seconds bigint, max_delay_seconds bigint",
        [(make_date("01-01"), 2, 1, 7, 60, 14 * 3600)],
    )


def test_coverage_gap_requires_full_page_above_all_previous_blocks(run):
    pages = [
        page(1, 100),
        page(2, 199),
        page(3, 500),
        page(3, 500),
        page(4, 900, size=99),
    ]
    assert_result(
        run(quality.fetch_coverage_gaps, {EXPLORER_RESPONSES: pages}),
        "response_id bigint, last_seen_block bigint, next_seen_block bigint",
        [(3, 298, 500)],
    )


def test_unfetched_ranges_start_at_block_zero_and_shrink_with_any_page(run):
    pages = [
        page(1, 100),
        page(2, 500),
        page(3, 150),
        page(4, 100, wallet=B),
        page(5, 150, 3, B),
    ]
    assert_result(
        run(quality.unfetched_block_ranges, {EXPLORER_RESPONSES: pages}),
        "wallet_address string, start_block bigint, end_block bigint",
        [(A, 0, 100), (A, 249, 500)],
    )


def test_transfer_conflicts_ignore_address_case_and_source_wallet(run):
    refetched = [item("same", to=B.upper()), item("changed", to="", value="2")]
    pages = [
        response(1, [item("same"), item("changed")]),
        response(2, refetched, B, time="03-31"),
    ]
    assert_result(
        run(quality.page_disagreements, {EXPLORER_RESPONSES: pages}),
        f"hash string, versions bigint, differing_columns string, last_seen_at {TIME}",
        [("changed", 2, "to_address,value_eth", at("03-31"))],
    )


def test_fetch_status_counts_failures_since_last_success(run):
    tables = {
        RAW_WALLETS: [
            {"doc_id": w, "address": w} for w in (f" {A.upper()}", B, C, "junk")
        ],
        EXPLORER_RESPONSES: [
            response(1, "refused", time="03-29"),
            response(2, [], time="03-30"),
            *[response(3, "refused", time="03-30")] * 2,
            response(4, [], action="tokentx", time="03-31"),
            response(5, "refused", B),
        ],
    }
    assert_result(
        run(quality.wallet_fetch_status, tables),
        f"wallet_address string, fetches bigint, last_success_at {TIME}, failures_since bigint",
        [(A, 3, at("03-30"), 1), (B, 1, None, 1), (C, 0, None, 0)],
    )
