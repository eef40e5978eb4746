"""Tests that streaming output matches a full build regardless of batching, failures and replays."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom import schemas
from ledgerloom.operators.raw_store import get_current_documents
from ledgerloom.queries import ingest_sql, streams_sql, warehouse_sql
from ledgerloom.sources.parquet import scan, scan_stream
from ledgerloom.sources.store import Store, Upsert
from ledgerloom.streaming import marts, registry, responses, sync
from ledgerloom.streaming.batches import Changes
from tests import awkward_ledger
from tests.support import (
    NOW,
    A,
    B,
    assert_same_rows,
    at,
    create_df,
    write_landing_file,
    rows_of,
    run_sql,
    fail_before_commit,
    transfer,
)


@pytest.fixture
def run_roughly(spark, awkward_snapshot, tmp_path):
    """Stream a table's rows in random order as three micro-batches, restarting for each.

    The second batch fails just before the store commit and is retried. Its entry is then deleted
    from Spark's checkpoint commit log, so that it is replayed before the third.
    """

    def run_stream(table, start_query):
        rows = awkward_ledger.tables(seed=1)[table]
        Random(0).shuffle(rows)
        for batch_id in range(3):
            write_landing_file(tmp_path / "landing", table, rows[batch_id::3])
            store = Store(spark, str(tmp_path / "store"), awkward_snapshot)
            stream_df = scan_stream(spark, str(tmp_path / "landing"), table)
            if batch_id == 1:
                with fail_before_commit(store), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    start_query(stream_df, store).awaitTermination()
            if batch_id == 2:
                delete_batch_commit(tmp_path / "store", 1)
            start_query(stream_df, store).awaitTermination()
        return store

    return run_stream


@pytest.fixture
def assert_matches(awkward_snapshot):
    def assert_matches_sql(df, sql):
        columns, expected = run_sql(awkward_snapshot, sql)
        assert expected
        assert_same_rows(df.select(*columns).collect(), expected)

    return assert_matches_sql


def delete_batch_commit(store_folder: Path, batch_id: int) -> None:
    (commits_folder,) = store_folder.glob("_streams/*/commits")
    for commit_file in (
        *commits_folder.glob(f"{batch_id}*"),
        *commits_folder.glob(f".{batch_id}.*"),
    ):
        commit_file.unlink()


def test_ingest(run_roughly, assert_matches):
    store = run_roughly(schemas.EXPLORER_RESPONSES, responses.stream_ingest)
    assert store.version == 3
    assert_matches(store.read(responses.CHANGE_LOG), streams_sql.STREAM_INGEST)
    triage_sql = ingest_sql.TRIAGE_RESPONSES
    failed_sql = (
        f"SELECT response_id, outcome FROM ({triage_sql}) WHERE outcome <> 'ok'"
    )
    assert_matches(store.read(schemas.FAILED_RESPONSES), failed_sql)


def test_fetch_health(run_roughly, assert_matches):
    store = run_roughly(schemas.EXPLORER_RESPONSES, responses.stream_fetch_health)
    assert_matches(store.read(responses.FETCH_HEALTH), streams_sql.STREAM_FETCH_HEALTH)


def test_wallet_registry(run_roughly, assert_matches):
    store = run_roughly(schemas.WALLET_REQUESTS, registry.stream_wallet_registry)
    wallets_df = get_current_documents(store.read(schemas.RAW_WALLETS), "address")
    assert_matches(wallets_df, streams_sql.STREAM_WALLET_REGISTRY)


def test_sync(spark, awkward_snapshot, run_roughly, assert_matches):
    def start_query(stream_df, store):
        wallets_df = scan(spark, awkward_snapshot, schemas.RAW_WALLETS)
        return sync.stream_sync(stream_df, lambda: wallets_df, store, clock=lambda: NOW)

    store = run_roughly(schemas.RAW_TRANSACTIONS, start_query)
    merged_df = store.read(schemas.DWH_TRANSACTIONS)
    assert_matches(
        merged_df, f"SELECT * EXCLUDE (id, prior_id) FROM ({warehouse_sql.FULL_RELOAD})"
    )
    ids = rows_of(merged_df, "id")
    assert len(set(ids)) == len(ids)
    wallets_sql = f"SELECT * EXCLUDE (prior_id) FROM ({warehouse_sql.MERGE_WALLETS})"
    assert_matches(store.read(schemas.DWH_WALLETS), wallets_sql)
    assert_matches(
        store.read(schemas.REJECTED_DOCUMENTS), warehouse_sql.WAREHOUSE_REJECTS
    )


def test_marts(run_roughly, assert_matches):
    store = run_roughly(schemas.DWH_TRANSACTIONS, marts.stream_marts)
    assert_matches(store.read(schemas.DAILY_SUMMARY), streams_sql.STREAM_MARTS)
    appended_rows = rows_of(
        store.read(schemas.TRANSACTIONS_APPEND), "updated_at", "transaction_id"
    )
    ids = [transaction_id for _, transaction_id in appended_rows]
    assert ids and ids == sorted(set(ids))


def test_wallet_activity(spark, awkward_snapshot, run_roughly, assert_matches):
    wallets_df = scan(spark, awkward_snapshot, schemas.DWH_WALLETS)
    store = run_roughly(
        schemas.DWH_TRANSACTIONS,
        lambda stream_df, store: marts.stream_wallet_activity(
            stream_df, wallets_df, store
        ),
    )
    assert_matches(
        store.read(schemas.WALLET_ACTIVITY), streams_sql.STREAM_WALLET_ACTIVITY
    )


def test_running_stream_resets_wallet_activity_when_only_transaction_is_superseded(
    spark, store, tmp_path
):
    wallets_df = create_df(
        spark, schemas.DWH_WALLETS, [{"id": 1, "address": A}, {"id": 2, "address": B}]
    )
    write_landing_file(tmp_path, schemas.DWH_TRANSACTIONS, [transfer(1, wallet=A)])
    stream_df = scan_stream(spark, str(tmp_path), schemas.DWH_TRANSACTIONS)
    query = marts.stream_wallet_activity(
        stream_df, wallets_df, store, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_landing_file(
            tmp_path, schemas.DWH_TRANSACTIONS, [transfer(2, wallet=B, hash="h1")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    columns = "wallet_id", "actual_tx_count", "net_balance_eth", "last_transaction_at"
    assert rows_of(store.read(schemas.WALLET_ACTIVITY), *columns) == [
        (1, 0, 0, None),
        (2, 1, 1, at("01-01 10:00")),
    ]


def test_change_feeds_propagate_commits_to_downstream_layers(spark, tmp_path):
    write_landing_file(tmp_path / "seed", schemas.DWH_TRANSACTIONS, [transfer(1)])
    raw = Store(spark, str(tmp_path / "raw"))
    marts_store = Store(spark, str(tmp_path / "marts"))
    warehouse = Store(spark, str(tmp_path / "warehouse"), seed=str(tmp_path / "seed"))

    def upsert_transaction(number, value):
        document = transfer(number, value=value, doc_id=f"d{number}")
        table = schemas.RAW_TRANSACTIONS
        raw.commit(Upsert(table, create_df(spark, table, [document])))

    def sync_and_read_summary():
        raw_feed = Changes(raw, schemas.RAW_TRANSACTIONS)
        wallets_df = raw.read(schemas.RAW_WALLETS)
        sync.stream_sync(raw_feed, lambda: wallets_df, warehouse).awaitTermination()
        warehouse_feed = Changes(warehouse, schemas.DWH_TRANSACTIONS)
        marts.stream_marts(warehouse_feed, marts_store).awaitTermination()
        summary_df = marts_store.read(schemas.DAILY_SUMMARY)
        return rows_of(summary_df, "transaction_count", "total_volume_eth")

    assert sync_and_read_summary() == [(1, 1)]
    upsert_transaction(2, "99")
    upsert_transaction(2, "20")
    assert sync_and_read_summary() == [(2, 21)]
    upsert_transaction(3, "300")
    assert rows_of(raw.written_between(schemas.RAW_TRANSACTIONS, 2, 3), "hash") == [
        ("h3",)
    ]
    assert sync_and_read_summary() == [(3, 321)]


@pytest.mark.parametrize("follows_store", [True, False])
def test_sync_merges_late_duplicate_and_null_timestamp_wallets(
    spark, tmp_path, follows_store
):
    raw, warehouse = (
        Store(spark, str(tmp_path / name)) for name in ("raw", "warehouse")
    )
    wallet_source = raw if follows_store else lambda: raw.read(schemas.RAW_WALLETS)

    def upsert_and_sync_wallets(day, *documents):
        fields = "doc_id", "address", "transaction_count", "last_updated"
        wallets_df = create_df(
            spark,
            schemas.RAW_WALLETS,
            [dict(zip(fields, values)) for values in documents],
        )
        raw.commit(Upsert(schemas.RAW_WALLETS, wallets_df))
        raw.compact(schemas.RAW_WALLETS)
        raw_feed = Changes(raw, schemas.RAW_TRANSACTIONS)
        sync.stream_sync(
            raw_feed, wallet_source, warehouse, lambda: at(day)
        ).awaitTermination()

    upsert_and_sync_wallets(
        "04-01", ("w1", A, 1, at("03-20")), ("w2", "idle", 2, at("03-20"))
    )
    upsert_and_sync_wallets(
        "04-02",
        ("w3", A, 77, at("03-25")),
        ("w4", B, 4, at("01-01")),
        ("w5", "c", 5, None),
    )
    merged_df = warehouse.read(schemas.DWH_WALLETS)
    counts = rows_of(merged_df, "address", "transaction_count")
    assert counts == [(A, 1), (B, 4), ("c", 5), ("idle", 2)]
    assert rows_of(merged_df.filter("address = 'idle'"), "loaded_at") == [
        (at("04-01"),)
    ]
