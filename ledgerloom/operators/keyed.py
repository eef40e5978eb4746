"""Skew-tolerant deduplication, lookups and ID assignment by key."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Keys = str | Sequence[str]

# Number of independent hash buckets for new IDs, selected by four hex digits of the key's MD5.
ID_LANES = 16**4
# 64-bit words in the `prefilter_by_keys` Bloom filter; about 1% false positives at ten million keys.
FILTER_WORDS = 1 << 21


def _key_names(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_per_key(
    rows: DataFrame, keys: Keys, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark applies the
    limit in every task before the shuffle, so a hot key shuffles at most `limit` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_key_names(keys)).orderBy(*order_by)
    )
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(rows: DataFrame, keys: Keys, *order_by: Column) -> DataFrame:
    """Keep the first row per key in the given order, deduplicating map-side before the shuffle."""
    return top_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a `lookup` with one row per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. A lookup that was just grouped by
    the key would prevent that. Null-safe equality partitions on expressions other than the key
    itself, so the split remains possible. Null keys still never match.
    """
    key_aliases = {key: f"_lookup_{key}" for key in _key_names(keys)}
    lookup = lookup.filter(
        reduce(operator.and_, (F.col(key).isNotNull() for key in key_aliases))
    )
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def matching(rows: DataFrame, other: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows whose key exists in `other`."""
    return join_lookup(rows, other.select(*_key_names(keys)).distinct(), keys, "inner")


def flag_matching(
    rows: DataFrame, other: DataFrame, keys: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's key exists in `other`."""
    flagged_keys = (
        other.select(*_key_names(keys)).distinct().withColumn(flag_col, F.lit(True))
    )
    return join_lookup(rows, flagged_keys, keys).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows whose key does not exist in `other`."""
    return (
        flag_matching(rows, other, keys, "_found")
        .filter(~F.col("_found"))
        .drop("_found")
    )


def prefilter_by_keys(table: DataFrame, batch: DataFrame, keys: Keys) -> DataFrame:
    """Drop most table rows whose key is not in the batch, at the cost of a scan.

    This avoids shuffling a large table for an exact join with a small batch. The batch's keys
    populate a Bloom filter (Bloom, 1970) of at most `FILTER_WORDS` rows, which bounds the broadcast
    size for any batch: an oversized batch only increases the false positive rate.
    """
    return table.join(*_build_key_filter(batch, keys), "left_semi")


def split_by_key_filter(
    table: DataFrame, batch: DataFrame, keys: Keys
) -> tuple[DataFrame, DataFrame]:
    """Split a table by Bloom filter into possible matches and rows definitely not in the batch."""
    bloom_filter, might_contain = _build_key_filter(batch, keys)
    return table.join(bloom_filter, might_contain, "left_semi"), table.join(
        bloom_filter, might_contain, "left_anti"
    )


def prefiltered_anti_join(table: DataFrame, batch: DataFrame, keys: Keys) -> DataFrame:
    """Anti-join a large table, scanning it twice but shuffling only the Bloom filter matches."""
    candidates, unmatched = split_by_key_filter(table, batch, keys)
    return unmatched.unionByName(candidates.join(batch, _key_names(keys), "left_anti"))


def _build_key_filter(batch: DataFrame, keys: Keys) -> tuple[DataFrame, Column]:
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in _key_names(keys))})"
    word_index = F.expr(f"pmod({hash_expr}, {FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int({hash_expr} >> {n} & 63))" for n in (40, 46, 52, 58)
        )
    )
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return F.broadcast(bloom_filter), might_contain


def filter_new_rows(
    batch: DataFrame, table: DataFrame, key: str, batch_keys: DataFrame | None = None
) -> DataFrame:
    """Return the batch rows whose key is not in a much larger table. Batch keys must be unique.

    `batch_keys` is an optional, cheaper source of the batch's keys and may contain duplicates.
    """
    candidates = prefilter_by_keys(
        table.select(key), batch if batch_keys is None else batch_keys, key
    )
    existing_keys = candidates.distinct().withColumn("_known", F.lit(True))
    return (
        batch.join(existing_keys, key, "left")
        .filter(F.col("_known").isNull())
        .drop("_known")
    )


def upsert(table: DataFrame, changes: DataFrame, keys: Keys) -> DataFrame:
    """Return the table with `changes` upserted. Keys must be unique in both inputs."""
    unchanged = table.join(
        changes.select(*_key_names(keys)), _key_names(keys), "left_anti"
    )
    return changes.select(*table.columns).unionByName(unchanged)


def highest(rows: DataFrame, column: str) -> Column:
    """Return a scalar subquery for the maximum of an integer column, or 0 if there is none."""
    return F.coalesce(rows.agg(F.max(column)).scalar(), F.lit(0))


def assign_row_ids(
    rows: DataFrame,
    key: str,
    id_offset: Column | int,
    name: str = "id",
    where: Column | bool = True,
) -> DataFrame:
    """Assign unique IDs greater than `id_offset`, with small gaps, to rows with unique keys.

    Each hash bucket is numbered independently, which avoids a global sort. IDs depend only on the
    keys, so they are deterministic across task retries. Rows not matching `where` get null.
    """
    bucket = F.conv(F.substring(F.md5(F.col(key)), 1, 4), 16, 10).cast("bigint")
    bucket_window = Window.partitionBy("_lane", "_numbered").orderBy(key)
    row_index = F.row_number().over(bucket_window).cast("bigint") - 1
    row_id = F.when(
        F.col("_numbered"), row_index * ID_LANES + F.col("_lane") + 1 + id_offset
    )
    bucketed = rows.withColumns({"_lane": bucket, "_numbered": F.lit(where)})
    return bucketed.withColumn(name, row_id).drop("_lane", "_numbered")
