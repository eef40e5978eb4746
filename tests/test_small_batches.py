"""Tests that small batches avoid full-table shuffles, even with changes too large to broadcast."""

from collections.abc import Iterator

import pytest

from ledgerloom import schemas
from ledgerloom.operators import decode, raw_store, registry
from ledgerloom.plans.ingest import parse_native_items
from ledgerloom.sources.parquet import scan
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.store import Replace, Store, Upsert
from ledgerloom.streaming.marts import ADDRESS_TOTALS, COUNTED_ROWS
from tests.support import (
    A,
    create_df,
    item,
    response,
    rows_of,
    settings,
    write_snapshot,
)

STORED_TABLES = (
    schemas.DWH_TRANSACTIONS,
    schemas.DWH_WALLETS,
    schemas.RAW_TRANSACTIONS,
    schemas.RAW_WALLETS,
    COUNTED_ROWS,
    ADDRESS_TOTALS,
)
STATIC_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
# Prefix of the folders written by a store's first commit.
BASE_VERSION_PREFIX = "/0000000001-"


@pytest.fixture(scope="module")
def read(spark, tmp_path_factory):
    """Yield a reader for tables that each have a base folder and a change folder."""
    store = Store(spark, str(tmp_path_factory.mktemp("changed")))
    for write_cls in (Replace, Upsert):
        store.commit(
            *(
                write_cls(table, create_df(spark, table, [{}]))
                for table in STORED_TABLES
            )
        )
    with settings(spark, STATIC_PLAN_CONF):
        yield store.read


def detect_unfiltered_shuffles(df, folder: str) -> list[bool]:
    """Return whether each scan of `folder` is shuffled before a broadcast semi join filters it."""

    def walk_plan(node, is_shuffled: bool) -> Iterator[bool]:
        node_name = node.nodeName()
        if (
            node_name.startswith("Scan parquet")
            and folder in node.relation().inputFiles()[0]
        ):
            yield is_shuffled
        is_key_filter = (
            node_name == "BroadcastHashJoin" and node.joinType().sql() == "LEFT SEMI"
        )
        is_shuffled = node_name == "Exchange" or is_shuffled and not is_key_filter
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i), is_shuffled)

    return list(walk_plan(df._jdf.queryExecution().executedPlan(), False))


def test_full_table_group_by_is_detected_as_shuffle(read):
    assert any(
        detect_unfiltered_shuffles(
            read(schemas.DWH_WALLETS).groupBy("address").count(), BASE_VERSION_PREFIX
        )
    )


def test_ingest_avoids_full_table_shuffles(spark, read):
    responses_df = create_df(
        spark, schemas.EXPLORER_RESPONSES, [response(1, [item("h1")])]
    )
    items_df = materialize(parse_native_items(responses_df))
    transfers_df = decode.native_transfers(items_df)
    fetches_df = decode.summarize_native_fetches(items_df)
    documents_df = raw_store.upsert_raw_transactions(
        read(schemas.RAW_TRANSACTIONS), transfers_df
    )
    wallets_df = registry.record_fetch_counts(read(schemas.RAW_WALLETS), fetches_df)
    assert (
        set(detect_unfiltered_shuffles(documents_df, BASE_VERSION_PREFIX))
        == set(detect_unfiltered_shuffles(wallets_df, BASE_VERSION_PREFIX))
        == {False}
    )


def test_only_duplicate_responses_are_shuffled(spark, tmp_path):
    responses = [response(n, [item(f"h{n}")]) for n in (1, 2, 2, 2, 3)]
    snapshot = write_snapshot(tmp_path, {schemas.EXPLORER_RESPONSES: responses})
    with settings(spark, STATIC_PLAN_CONF):
        pages_df = decode.read_pages(scan(spark, snapshot, schemas.EXPLORER_RESPONSES))
        # The only scan that is shuffled unfiltered reads just the response IDs.
        assert sorted(detect_unfiltered_shuffles(pages_df, snapshot)) == [
            False,
            False,
            True,
        ]
        assert rows_of(pages_df, "response_id", "item_count") == [
            (1, 1),
            (2, 1),
            (3, 1),
        ]
