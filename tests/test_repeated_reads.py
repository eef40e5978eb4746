"""Tests that jobs avoid redundant scans of large tables and still handle edge-case rows."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from ledgerloom.plans import cycles, ingest, marts
from ledgerloom.schemas import (
    DAILY_SUMMARY,
    DWH_TRANSACTIONS,
    DWH_WALLETS,
    EXPLORER_RESPONSES,
    FAILED_RESPONSES,
    RAW_TRANSACTIONS,
    RAW_WALLETS,
    SYNC_STATE,
    TRANSACTIONS_APPEND,
    MALFORMED_ITEMS,
)
from ledgerloom.sources.explorer import replay_all
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.store import Replace, Store, Upsert
from tests.support import (
    NOW,
    A,
    B,
    at,
    create_df,
    item,
    make_date,
    response,
    rows_of,
    settings,
    staged,
    transfer,
    write_snapshot,
)

# Large enough that rows read from the other test tables are negligible.
LARGE_ROW_COUNT = 2000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SYNC_STATE_ROWS = [{"state_id": "last_sync", "synced_at": at("03-10")}]


@contextmanager
def at_most_passes(spark, most: int) -> Iterator[None]:
    """Assert that the block scans the large table between 1 and `most` times.

    The scan count is the total input records divided by `LARGE_ROW_COUNT`, rounded.
    """
    scala_context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway

    def get_input_records_by_stage() -> dict[int, int]:
        scala_context.listenerBus().waitUntilEmpty()
        no_quantiles = gateway.new_array(gateway.jvm.double, 0)
        stages = scala_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        stages = gateway.jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
        return {stage.stageId(): stage.inputRecords() for stage in stages}

    last_stage_id = max(get_input_records_by_stage(), default=-1)
    yield
    scan_count = round(
        sum(
            count
            for stage_id, count in get_input_records_by_stage().items()
            if stage_id > last_stage_id
        )
        / LARGE_ROW_COUNT
    )
    assert 0 < scan_count <= most


def document(number, fetched_at, **fields):
    return transfer(
        number, doc_id=f"d{number}", fetched_at=fetched_at and at(fetched_at), **fields
    )


def test_cycle_finds_changed_keys_in_one_scan(spark, tmp_path):
    tables = {
        RAW_TRANSACTIONS: [document(n, "03-01") for n in range(LARGE_ROW_COUNT)],
        RAW_WALLETS: [{"doc_id": "w1", "address": A}],
        SYNC_STATE: SYNC_STATE_ROWS,
    }
    seed = write_snapshot(tmp_path / "seed", tables)
    raw, warehouse = (
        Store(spark, str(tmp_path / name), seed) for name in ("raw", "warehouse")
    )
    transport = replay_all(
        create_df(spark, EXPLORER_RESPONSES, [response(1, [item("h1")])])
    )
    with settings(spark, NO_BROADCAST_CONF), at_most_passes(spark, 4):
        cycles.fetch_and_sync_cycle(transport, raw, warehouse, NOW)
    assert rows_of(warehouse.read(DWH_TRANSACTIONS), "hash") == [("h1",)]


def test_cycle_skips_superseded_deleted_and_missing_key_documents(spark, tmp_path):
    raw, warehouse = (
        Store(spark, str(tmp_path / name)) for name in ("raw", "warehouse")
    )
    warehouse.commit(Replace(SYNC_STATE, create_df(spark, SYNC_STATE, SYNC_STATE_ROWS)))
    existing_docs = [document(n, "03-20") for n in (1, 2, 3, 4)]
    existing_docs += [
        document(5, "03-01"),
        document(6, "03-20", hash="h5"),
        document(7, None),
    ]
    existing_docs += [document(8, "03-20", hash=None), document(9, "03-20", hash="")]
    raw.commit(
        Replace(RAW_TRANSACTIONS, create_df(spark, RAW_TRANSACTIONS, existing_docs))
    )
    updated_docs = [
        document(1, "03-01"),
        document(2, "03-21", hash="other"),
        document(7, "03-21"),
    ]
    deleted_df = create_df(spark, RAW_TRANSACTIONS, [{"doc_id": "d3"}])
    raw.commit(
        Upsert(
            RAW_TRANSACTIONS,
            create_df(spark, RAW_TRANSACTIONS, updated_docs),
            deleted_df,
        )
    )

    empty_transport = replay_all(create_df(spark, EXPLORER_RESPONSES, []))
    report = cycles.fetch_and_sync_cycle(empty_transport, raw, warehouse, NOW)
    assert report.sync.extracted == {"raw_wallets": 0, "raw_transactions": 3}
    assert rows_of(warehouse.read(DWH_TRANSACTIONS), "hash") == [
        ("h4",),
        ("h7",),
        ("other",),
    ]


def test_ingest_records_page_outcomes_without_rescanning_items(spark, store):
    # The malformed items and response bodies are synthetic.
    malformed_page = response(2, [item(""), item("h1"), item("h2", value="x")], B)
    pages = [
        response(1, [item(f"h{n}") for n in range(LARGE_ROW_COUNT)]),
        malformed_page,
        malformed_page,
    ]
    pages += [
        response(3, "Max rate limit reached"),
        response(4, [], body=None),
        response(5, [], B),
    ]
    with settings(spark, {"spark.sql.parquet.filterPushdown": "false"}), at_most_passes(
        spark, 3
    ):
        outcomes = ingest.ingest_wallet_fetches(
            create_df(spark, EXPLORER_RESPONSES, pages), store
        )
    assert outcomes == {"ok": 3, "rate_limited": 1, "unreadable": 1}
    assert rows_of(store.read(FAILED_RESPONSES), "response_id") == [(3,), (4,)]
    malformed_items = rows_of(
        store.read(MALFORMED_ITEMS), "response_id", "item_index", "reason"
    )
    assert malformed_items == [(2, 0, "missing_hash"), (2, 2, "bad_value")]
    assert rows_of(store.read(RAW_WALLETS), "address", "transaction_count") == [
        (A, LARGE_ROW_COUNT),
        (B, 0),
    ]


def test_initial_build_writes_staged_rows_once(spark, store):
    transactions = [
        transfer(1),
        transfer(2, hash="h1"),
        transfer(3, None, time=None, hash=None),
    ]
    warehouse_dfs = create_df(spark, DWH_WALLETS, []), create_df(
        spark, DWH_TRANSACTIONS, transactions
    )
    staged_df = marts.build_marts(*warehouse_dfs, store, NOW, checks=[])[
        "stg_transactions"
    ]
    expected_df = staged(spark, transactions)
    assert (staged_df.dtypes, rows_of(staged_df)) == (
        expected_df.dtypes,
        rows_of(expected_df),
    )
    assert set(staged_df.inputFiles()) == set(
        store.read(TRANSACTIONS_APPEND).inputFiles()
    )


def read_daily_summary(store):
    return rows_of(
        store.read(DAILY_SUMMARY), "transaction_date", "transaction_count", "updated_at"
    )


def test_initial_repair_skips_affected_date_lookup(spark, store):
    transactions_df = materialize(
        create_df(spark, DWH_TRANSACTIONS, map(transfer, range(LARGE_ROW_COUNT)))
    )
    with at_most_passes(spark, 3):
        marts.repair_daily_summary(transactions_df, store, NOW)
    assert read_daily_summary(store) == [(make_date("01-01"), LARGE_ROW_COUNT, NOW)]


def test_incremental_repair_scans_warehouse_once(spark, store):
    initial_rows = [transfer(0, loaded_at=at("01-04"))]
    marts.repair_daily_summary(
        create_df(spark, DWH_TRANSACTIONS, initial_rows), store, at("01-05")
    )
    superseded_rows = [
        transfer(row_id, hash="h0") for row_id in range(2, LARGE_ROW_COUNT)
    ]
    late_row = transfer(1, time="01-02", loaded_at=NOW)
    transactions_df = materialize(
        create_df(
            spark, DWH_TRANSACTIONS, [*initial_rows, *superseded_rows, late_row]
        ).coalesce(1)
    )
    with settings(spark, {"spark.sql.parquet.filterPushdown": "false"}), at_most_passes(
        spark, 1
    ):
        marts.repair_daily_summary(transactions_df, store, NOW)
    assert read_daily_summary(store) == [
        (make_date("01-01"), 1, at("01-05")),
        (make_date("01-02"), 1, NOW),
    ]


@pytest.mark.parametrize("first_rows", [0, 3])
def test_repair_handles_empty_input_null_timestamps_and_duplicates(
    spark, store, first_rows
):
    transactions = [
        transfer(1, time=None),
        transfer(2, None, hash=None),
        transfer(3, hash=None),
    ]
    marts.repair_daily_summary(
        create_df(spark, DWH_TRANSACTIONS, transactions[:first_rows]), store, NOW
    )
    assert read_daily_summary(store) == (
        [(make_date("01-01"), 1, NOW)] if first_rows else []
    )
    null_loaded_at_row = transfer(4, time="01-02", loaded_at=None)
    transactions = [
        transactions[0],
        null_loaded_at_row,
        null_loaded_at_row,
        transfer(5, time="01-03", hash="h1"),
    ]
    marts.repair_daily_summary(
        create_df(spark, DWH_TRANSACTIONS, transactions), store, at("04-02")
    )
    assert read_daily_summary(store)[-2:] == [
        (make_date(day), 1, at("04-02")) for day in ("01-02", "01-03")
    ]
