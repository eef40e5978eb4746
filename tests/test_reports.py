"""Tests for raw store and warehouse lookups, listings and statistics, with hand-computed results."""

from ledgerloom.queries import raw_store, warehouse
from ledgerloom.schemas import (
    AMOUNT,
    DWH_TRANSACTIONS,
    DWH_WALLETS,
    RAW_TRANSACTIONS,
    RAW_WALLETS,
    SYNC_STATE,
    TIME,
    WALLET_REQUESTS,
)
from tests.support import A, B, C, assert_result, at, transfer

REQUESTS = [
    (1, "lookup", A.upper(), at("03-01")),
    (1, "lookup", A.upper(), at("03-01")),
    (2, "lookup", f" {A}", at("03-01")),
    (3, "lookup", C, at("03-01")),
    (4, "fetch", B, at("03-01")),
    (5, "fetch", "JUNK", at("03-03")),
    (6, "fetch", "junk", at("03-02")),
    (7, "fetch", "", at("03-02")),
]
TABLES = {
    WALLET_REQUESTS: [
        dict(zip(WALLET_REQUESTS.columns, request)) for request in REQUESTS
    ],
    RAW_WALLETS: [
        {"doc_id": "w1", "address": None, "last_updated": at("03-12")},
        {"doc_id": "w2", "address": B},
        {"doc_id": "w3", "address": A},
        {"doc_id": "w4", "address": A},
    ],
    RAW_TRANSACTIONS: [
        transfer(1, value="1", doc_id="d1", fetched_at=at("03-10")),
        transfer(1, A, C, C, "5", doc_id="d2", fetched_at=at("03-11")),
        transfer(7, A, A, A, None, doc_id="d3", fetched_at=at("03-11")),
        transfer(8, A, B, "short", "3", doc_id="d4", fetched_at=at("03-11")),
    ],
    DWH_WALLETS: [{"id": 1, "address": A}, {"id": 2, "address": C}],
    DWH_TRANSACTIONS: [
        transfer(1, value="2"),
        transfer(2, A, A, A, "3", hash="h1"),
        transfer(3, A.upper(), value="7"),
        transfer(4, B, value=None),
    ],
    SYNC_STATE: [{"state_id": "last_sync", "synced_at": at("03-10")}],
}


def test_fetch_creates_missing_wallet_with_earliest_request_time(run):
    assert_result(
        run(raw_store.ensure_wallets, TABLES),
        f"address string, transaction_count int, added_at {TIME}",
        [("junk", 0, at("03-02"))],
    )


def test_lookup_ignores_case_but_not_whitespace_and_returns_oldest_document(run):
    matched_df = run(raw_store.lookup_wallets, TABLES)
    assert_result(matched_df, "request_id bigint, doc_id string", [(1, "w3")])


def test_list_wallets_sorts_by_address_with_nulls_last(run):
    assert_result(
        run(raw_store.list_wallets, TABLES),
        "list_position bigint, doc_id string, total_count bigint",
        [(1, "w3", 4), (2, "w4", 4), (3, "w2", 4), (4, "w1", 4)],
    )


def test_page_can_start_between_documents_with_same_hash(run):
    assert_result(
        run(raw_store.page_transactions, TABLES, 2, 1),
        "list_position bigint, doc_id string, total_count bigint",
        [(2, "d2", 4), (3, "d3", 4)],
    )


def test_address_participation_counts_duplicate_hashes_and_self_transfers_once(run):
    assert_result(
        run(raw_store.address_participation, TABLES),
        "address string, transaction_count bigint, sent_count bigint, received_count bigint",
        [(A, 2, 2, 1), (B, 2, 1, 1)],
    )


def test_raw_volume_stats_include_all_documents_and_exclude_nulls_from_average(run):
    assert_result(
        run(raw_store.raw_volume_stats, TABLES),
        f"wallets_count bigint, transactions_count bigint, total_volume_eth {AMOUNT}, "
        f"avg_value_eth double, max_value_eth {AMOUNT}",
        [(4, 4, 9, 3.0, 5)],
    )


def test_wallet_stats_do_not_deduplicate_or_normalize_rows(run):
    assert_result(
        run(warehouse.wallet_stats, TABLES),
        f"address string, actual_tx_count bigint, total_sent_eth {AMOUNT}, "
        f"total_received_eth {AMOUNT}",
        [(A, 2, 5, 3), (C, 0, 0, 0)],
    )


def test_overall_statistics(run):
    assert_result(
        run(warehouse.overall_stats, TABLES),
        f"total_wallets bigint, total_transactions bigint, total_volume_eth {AMOUNT}, "
        "avg_transaction_eth double",
        [(2, 4, 12, 4.0)],
    )


def test_top_wallets_ranks_null_volume_first_and_is_case_sensitive(run):
    assert_result(
        run(warehouse.top_wallets, TABLES),
        f"volume_rank int, wallet_address string, tx_count bigint, total_volume {AMOUNT}",
        [(1, B, 1, None), (2, A.upper(), 1, 7), (3, A, 2, 5)],
    )


def test_dry_run_extracts_rows_strictly_after_cursor(run):
    assert_result(
        run(warehouse.load_metrics, TABLES),
        "source_table string, source_rows bigint, extracted bigint, rejected bigint, "
        f"inserted bigint, matched bigint, next_cursor {TIME}",
        [
            ("raw_transactions", 4, 3, 0, 2, 1, at("03-12")),
            ("raw_wallets", 4, 1, 1, 0, 0, at("03-12")),
        ],
    )
