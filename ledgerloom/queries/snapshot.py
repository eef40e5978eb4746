"""Shared query helpers: the default run time, input readers and the working store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import staging
from ledgerloom.schemas import DWH_TRANSACTIONS, DWH_WALLETS, Table
from ledgerloom.sources.parquet import scan
from ledgerloom.sources.scratch import new_scratch_path
from ledgerloom.sources.store import Replace, Store

# Queries never read the system clock, so results are deterministic for a given snapshot. This is
# the default run time when `as_of` is not provided.
RUN_TIME = datetime(2024, 4, 1)


def create_working_store(spark: SparkSession, seed: str | None = None) -> Store:
    """Create a store in the shared scratch directory, optionally from a `seed` snapshot."""
    return Store(spark, new_scratch_path(spark, "store"), seed)


def publish_and_read(table: Table, df: DataFrame) -> DataFrame:
    """Write `df` to a table in a new store and read it back."""
    store = create_working_store(df.sparkSession)
    store.commit(Replace(table, df))
    return store.read(table)


def staged_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_wallets(scan(spark, data_dir, DWH_WALLETS))


def read_staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_transactions(scan(spark, data_dir, DWH_TRANSACTIONS))


def read_standardized_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staged rows before deduplication, so counting and sampling avoid a shuffle."""
    return staging.standardize_transactions(scan(spark, data_dir, DWH_TRANSACTIONS))


def with_prior_id(after_df: DataFrame, before_df: DataFrame, key: str) -> DataFrame:
    """Add `prior_id` to a merged table: the row's id if it existed in `before_df`, else null.

    A merge assigns new rows ids above the existing maximum, so no join is needed to identify them.
    """
    prior_id = F.when(F.col("id") <= before_df.agg(F.max("id")).scalar(), F.col("id"))
    other_columns = [name for name in after_df.columns if name != key]
    return after_df.select(key, prior_id.alias("prior_id"), *other_columns)
