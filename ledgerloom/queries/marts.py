"""Queries for the staging layer, the transaction timeline and the marts."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.times import timestamp_literal
from ledgerloom.operators import marts as models
from ledgerloom.operators import timeline
from ledgerloom.plans import cycles
from ledgerloom.plans import marts as jobs
from ledgerloom.queries.snapshot import (
    RUN_TIME,
    publish_and_read,
    read_staged_transactions,
    staged_wallets,
    read_standardized_transactions,
    create_working_store,
)
from ledgerloom.schemas import (
    DAILY_SUMMARY,
    DWH_TRANSACTIONS,
    DWH_WALLETS,
    TRANSACTIONS_APPEND,
    WALLET_ACTIVITY,
    WALLET_DIMENSION,
)
from ledgerloom.sources.parquet import scan
from ledgerloom.sources.store import Store

# Snapshots contain no marts, so incremental queries first replay the previous build. These are
# the default timestamps for that build.
LAST_BUILD = datetime(2024, 3, 1, 12)
LAST_REPAIR = datetime(2024, 3, 23, 12)


def stage_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse wallets with staging column names and lowercase addresses."""
    return staged_wallets(spark, data_dir)


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest loaded row per hash, with staging column names and lowercase addresses."""
    return read_staged_transactions(spark, data_dir)


def transaction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-wallet running volume, recency rank and previous timestamp to staged transactions."""
    return timeline.transaction_timeline(
        read_staged_transactions(spark, data_dir),
        read_standardized_transactions(spark, data_dir),
    )


def raw_running_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's running sum of raw amounts, including negative values."""
    return timeline.raw_running_volume(
        read_staged_transactions(spark, data_dir),
        read_standardized_transactions(spark, data_dir),
    )


def _build_wallet_activity(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    address_totals = models.address_totals(read_staged_transactions(spark, data_dir))
    wallet_totals = models.wallet_transaction_totals(
        staged_wallets(spark, data_dir), address_totals
    )
    return models.wallet_activity(wallet_totals, as_of)


def wallet_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Publish each watched wallet's total sent, total received and net flow."""
    return publish_and_read(
        WALLET_ACTIVITY, _build_wallet_activity(spark, data_dir, as_of)
    )


def wallet_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each wallet's registry attributes joined with its activity metrics."""
    activity = _build_wallet_activity(spark, data_dir, RUN_TIME)
    dimension = models.wallet_dimension(staged_wallets(spark, data_dir), activity)
    return publish_and_read(WALLET_DIMENSION, dimension)


def daily_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Publish daily transaction counts, distinct participants, volume, failures and gas usage."""
    daily_totals = models.daily_transactions(read_staged_transactions(spark, data_dir))
    return publish_and_read(DAILY_SUMMARY, models.daily_summary(daily_totals, as_of))


def _run_initial_and_incremental(
    job: Callable[[DataFrame, Store, datetime], None],
    transactions: DataFrame,
    earlier: datetime,
    as_of: datetime,
) -> Store:
    """Run an incremental job on transactions loaded up to `earlier`, then on all transactions."""
    mart_store = create_working_store(transactions.sparkSession)
    job(
        transactions.filter(F.col("loaded_at") <= timestamp_literal(earlier)),
        mart_store,
        earlier,
    )
    job(transactions, mart_store, as_of)
    return mart_store


def refresh_daily_summary(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = LAST_BUILD,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Build the daily summary as of `earlier`, then refresh it from its latest date onward."""
    transactions = scan(spark, data_dir, DWH_TRANSACTIONS)
    mart_store = _run_initial_and_incremental(
        jobs.refresh_daily_summary, transactions, earlier, as_of
    )
    return mart_store.read(DAILY_SUMMARY)


def repair_daily_summary(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = LAST_REPAIR,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Build the daily summary as of `earlier`, then recompute the dates affected by later loads."""
    transactions = scan(spark, data_dir, DWH_TRANSACTIONS)
    mart_store = _run_initial_and_incremental(
        jobs.repair_daily_summary, transactions, earlier, as_of
    )
    return mart_store.read(DAILY_SUMMARY)


def append_new_transactions(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = LAST_BUILD,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Build the append-only mart as of `earlier`, then append rows above its ID high-water mark."""
    transactions = scan(spark, data_dir, DWH_TRANSACTIONS)
    mart_store = _run_initial_and_incremental(
        jobs.append_new_transactions, transactions, earlier, as_of
    )
    return mart_store.read(TRANSACTIONS_APPEND)


def build_marts(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Build, publish and validate all ten models, returning their row counts and control totals."""
    warehouse_tables = scan(spark, data_dir, DWH_WALLETS), scan(
        spark, data_dir, DWH_TRANSACTIONS
    )
    return jobs.compute_control_totals(
        jobs.build_marts(*warehouse_tables, create_working_store(spark), as_of)
    )


def reload_and_rebuild_marts(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Run a full reload and model rebuild; return the wallet dimension keyed by stored address."""
    raw_store = create_working_store(spark, data_dir)
    warehouse_store = create_working_store(spark, data_dir)
    mart_store = create_working_store(spark)
    cycles.reload_and_rebuild_marts(raw_store, warehouse_store, mart_store, as_of)
    stored_addresses = warehouse_store.read(DWH_WALLETS).select(
        "address", F.col("id").alias("wallet_id")
    )
    dimension = stored_addresses.join(mart_store.read(WALLET_DIMENSION), "wallet_id")
    return dimension.select("address", *WALLET_DIMENSION.columns)
