"""Queries that run each streaming job until it has processed all files in a snapshot."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.times import timestamp_literal
from ledgerloom.operators.raw_store import get_current_documents
from ledgerloom.queries.snapshot import RUN_TIME, with_prior_id, create_working_store
from ledgerloom.schemas import (
    DAILY_SUMMARY,
    DWH_TRANSACTIONS,
    DWH_WALLETS,
    EXPLORER_RESPONSES,
    RAW_TRANSACTIONS,
    RAW_WALLETS,
    WALLET_ACTIVITY,
    WALLET_REQUESTS,
)
from ledgerloom.sources.parquet import scan, scan_stream
from ledgerloom.streaming import marts, registry, responses, sync


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of ETH and token transfers, with each landed response logged once."""
    raw_store = create_working_store(spark)
    response_stream = scan_stream(spark, data_dir, EXPLORER_RESPONSES)
    responses.stream_ingest(response_stream, raw_store).awaitTermination()
    return raw_store.read(responses.CHANGE_LOG)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly explorer metrics: successes, rate limits, errors and items received."""
    store = create_working_store(spark)
    response_stream = scan_stream(spark, data_dir, EXPLORER_RESPONSES)
    responses.stream_fetch_health(response_stream, store).awaitTermination()
    return store.read(responses.FETCH_HEALTH)


def stream_wallet_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all register and fetch requests and return one raw wallet per address."""
    raw_store = create_working_store(spark, data_dir)
    request_stream = scan_stream(spark, data_dir, WALLET_REQUESTS)
    registry.stream_wallet_registry(request_stream, raw_store).awaitTermination()
    return get_current_documents(raw_store.read(RAW_WALLETS), "address").drop("doc_id")


def stream_sync(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return warehouse transactions after a streaming sync; `synced` flags the upserted rows."""
    warehouse = create_working_store(spark, data_dir)
    before_df = warehouse.read(DWH_TRANSACTIONS)
    # Use a load time later than any existing one to identify exactly the rows the stream upserts.
    max_loaded_at = before_df.agg(F.max("loaded_at")).first()[0]
    load_time = (
        as_of
        if max_loaded_at is None or max_loaded_at < as_of
        else max_loaded_at + timedelta(microseconds=1)
    )
    sync.stream_sync(
        scan_stream(spark, data_dir, RAW_TRANSACTIONS),
        lambda: scan(spark, data_dir, RAW_WALLETS),
        warehouse,
        clock=lambda: load_time,
    ).awaitTermination()
    after_df = with_prior_id(warehouse.read(DWH_TRANSACTIONS), before_df, "hash")
    is_synced = F.col("loaded_at").eqNullSafe(timestamp_literal(load_time))
    return after_df.withColumn("synced", is_synced).drop("loaded_at")


def stream_marts(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the daily summary, updated in each micro-batch along with the append table."""
    store = create_working_store(spark)
    tx_stream = scan_stream(spark, data_dir, DWH_TRANSACTIONS)
    marts.stream_marts(tx_stream, store, clock=lambda: as_of).awaitTermination()
    return store.read(DAILY_SUMMARY).drop("updated_at")


def stream_wallet_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return each wallet's transaction count and ETH totals, updated in each micro-batch."""
    store = create_working_store(spark)
    tx_stream = scan_stream(spark, data_dir, DWH_TRANSACTIONS)
    wallets = scan(spark, data_dir, DWH_WALLETS)
    marts.stream_wallet_activity(
        tx_stream, wallets, store, clock=lambda: as_of
    ).awaitTermination()
    return store.read(WALLET_ACTIVITY).select(
        "wallet_id",
        "wallet_address",
        "actual_tx_count",
        "total_sent_eth",
        "total_received_eth",
        "net_balance_eth",
        "last_transaction_at",
    )
