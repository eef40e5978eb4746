"""Tests for warehouse loads across reruns, failures and restarts."""

import pytest

from ledgerloom.plans import cycles
from ledgerloom.schemas import (
    DWH_TRANSACTIONS,
    DWH_WALLETS,
    EXPLORER_RESPONSES,
    RAW_TRANSACTIONS,
    RAW_WALLETS,
    REJECTED_DOCUMENTS,
    SYNC_STATE,
)
from ledgerloom.sources.explorer import replay_all
from ledgerloom.sources.store import Replace, Store
from tests.support import (
    NOW,
    A,
    B,
    Stopped,
    at,
    create_df,
    item,
    response,
    rows_of,
    fail_before_commit,
    transfer,
)

TABLES = DWH_WALLETS, DWH_TRANSACTIONS, REJECTED_DOCUMENTS, SYNC_STATE
WALLETS = [{"doc_id": "w1", "address": A, "last_updated": at("03-05")}]


def document(number, fetched_at, **fields):
    return transfer(
        number, doc_id=f"d{number}", fetched_at=fetched_at and at(fetched_at), **fields
    )


DOCUMENTS = [document(1, "03-01"), document(2, None), document(3, "03-02", hash="")]


def create_raw_dataframes(spark, documents, wallets=WALLETS):
    return create_df(spark, RAW_WALLETS, wallets), create_df(
        spark, RAW_TRANSACTIONS, documents
    )


def read_warehouse_tables(warehouse):
    return [rows_of(warehouse.read(table)) for table in TABLES]


def test_cycle_resumes_after_failed_load_without_refetching(spark, tmp_path):
    raw, warehouse = (
        Store(spark, str(tmp_path / name)) for name in ("raw", "warehouse")
    )
    wallets = [*WALLETS, {"doc_id": "w2", "address": B}]
    raw.commit(Replace(RAW_WALLETS, create_df(spark, RAW_WALLETS, wallets)))
    recorded_responses = [response(1, [item("h1")], A), response(2, [item("h2")], B)]
    transport = replay_all(create_df(spark, EXPLORER_RESPONSES, recorded_responses))

    with fail_before_commit(warehouse), pytest.raises(Stopped):
        cycles.fetch_and_sync_cycle(transport, raw, warehouse, NOW, fetch_limit=1)
    raw = Store(spark, raw.root)
    warehouse = Store(spark, warehouse.root)
    assert read_warehouse_tables(warehouse) == [[]] * len(TABLES)

    report = cycles.fetch_and_sync_cycle(
        lambda _: pytest.fail("refetched"), raw, warehouse, NOW
    )
    assert report.wallets_triggered == 1
    assert rows_of(warehouse.read(DWH_TRANSACTIONS), "hash") == [("h1",)]
    assert rows_of(warehouse.read(DWH_WALLETS), "address", "transaction_count") == [
        (A, 1),
        (B, 0),
    ]
