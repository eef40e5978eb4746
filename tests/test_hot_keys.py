"""Operators stay correct, and their plans stay parallel, when the data is heavily skewed to one key."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import keyed, listings, ordered, registry
from ledgerloom.operators.staging import stage_transactions
from ledgerloom.queries import analytics_sql, marts_sql, quality_sql, raw_store_sql
from ledgerloom.queries.catalog import get_snapshot_queries
from ledgerloom.schemas import DWH_TRANSACTIONS, RAW_WALLETS
from ledgerloom.sources.parquet import save_bucketed, scan
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    rows_of,
    run_sql,
    settings,
)

QUERIES = get_snapshot_queries()
SPLIT_SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def tiny_slices(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 4)
    monkeypatch.setattr(listings, "MAX_TOP_K", 10)
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(60_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize(
    ("name", "statements"),
    [
        ("transaction_timeline", marts_sql),
        ("raw_running_volume", marts_sql),
        ("daily_gas_fees", analytics_sql),
        ("late_arrival_audit", quality_sql),
        ("fetch_coverage_gaps", quality_sql),
        ("unfetched_block_ranges", quality_sql),
        ("pass_through_transfers", analytics_sql),
        ("fifo_lots", analytics_sql),
        ("page_transactions", raw_store_sql),
    ],
)
def test_sliced_groups_match_reference_sql(
    spark, awkward_snapshot, tiny_slices, name, statements
):
    result_df = QUERIES[name](spark, awkward_snapshot)
    assert "_slice" in get_executed_plan(result_df)
    _, expected = run_sql(awkward_snapshot, getattr(statements, name.upper()))
    assert expected
    assert_same_rows(result_df.collect(), expected)


def test_unlimited_watch_list_is_numbered_consecutively_across_slices(
    spark, data_root, tiny_slices
):
    wallets_df = scan(spark, str(data_root / "sf0.01"), RAW_WALLETS)
    watch_list = rows_of(
        registry.get_monitored_wallets(wallets_df, list_limit=0, fetch_limit=0)
    )
    assert len(watch_list) > registry.FETCH_LIMIT
    assert [position for _, position in watch_list] == list(
        range(1, len(watch_list) + 1)
    )


def test_split_points_balance_hot_key_with_tied_sort_values(skewed, tiny_slices):
    sort_key = F.struct(
        F.col("key").alias("_0"), F.lit("tie").alias("_1"), F.col("id").alias("_2")
    )
    split_points = ordered._compute_split_points(skewed.select(sort_key.alias("place")))
    slice_sizes = Counter(
        skewed.select("key", split_points.slice_of(F.col("key"), sort_key)).collect()
    )
    assert split_points.groups == {0}
    assert max(slice_sizes.values()) < 60_000 / 16


def test_first_per_key_partially_deduplicates_before_shuffle(skewed):
    plan = get_executed_plan(keyed.first_per_key(skewed, "key", F.col("id")))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_join_to_own_aggregate_uses_skew_join(spark, skewed):
    with settings(spark, SPLIT_SMALL_PARTITIONS):
        joined_df = keyed.join_lookup(skewed, skewed.groupBy("key").count(), "key")
        assert "skew=true" in get_executed_plan(joined_df)
    assert Counter(row["count"] for row in joined_df.collect()) == {
        20_000: 20_000,
        1: 40_000,
    }


def test_table_bucketed_by_hash_is_staged_without_shuffle(spark, awkward_snapshot):
    transactions_df = scan(spark, awkward_snapshot, DWH_TRANSACTIONS)
    staged_df = stage_transactions(
        save_bucketed(transactions_df, "by_hash", "hash", buckets=4)
    )
    assert "Exchange" not in get_executed_plan(staged_df)
    assert_same_rows(
        staged_df.collect(), run_sql(awkward_snapshot, marts_sql.STAGE_TRANSACTIONS)[1]
    )


def test_unused_window_columns_are_pruned_from_plan(
    spark, awkward_snapshot, tiny_slices
):
    timeline_df = QUERIES["transaction_timeline"](spark, awkward_snapshot)
    assert "_slice" not in get_executed_plan(
        timeline_df.select("transaction_id", "value_eth")
    )


def test_null_join_keys_never_match(spark):
    left_df = spark.sql("select * from values (1), (1), (2), (null) as rows(key)")
    right_df = spark.sql("select * from values (1), (1), (null) as other(key)")
    assert rows_of(keyed.matching(left_df, right_df, "key")) == [(1,), (1,)]
    assert rows_of(keyed.anti_join(left_df, right_df, "key")) == [(2,), (None,)]


@pytest.mark.parametrize(
    ("words", "most_kept"), [(keyed.FILTER_WORDS, 510), (4, 60_000)]
)
def test_key_prefilter_has_no_false_negatives(spark, monkeypatch, words, most_kept):
    monkeypatch.setattr(keyed, "FILTER_WORDS", words)
    filtered_df = keyed.prefilter_by_keys(
        spark.range(60_000), spark.range(0, 60_000, 120), "id"
    )
    ids = {row.id for row in filtered_df.collect()}
    assert ids >= set(range(0, 60_000, 120))
    assert len(ids) <= most_kept


def test_row_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(100_000).select(F.col("id").cast("string").alias("key"))
    ids_by_key = dict(keyed.assign_row_ids(keys_df, "key", 700).collect())
    assert len(set(ids_by_key.values())) == 100_000
    assert min(ids_by_key.values()) > 700
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            dict(keyed.assign_row_ids(keys_df.repartition(5), "key", 700).collect())
            == ids_by_key
        )
