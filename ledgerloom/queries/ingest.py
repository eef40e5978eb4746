"""Queries that ingest block explorer data into the raw store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import decode, registry
from ledgerloom.operators.keyed import upsert
from ledgerloom.operators.raw_store import get_current_documents
from ledgerloom.plans import ingest, service
from ledgerloom.queries.snapshot import RUN_TIME, create_working_store
from ledgerloom.schemas import (
    EXPLORER_RESPONSES,
    RAW_TRANSACTIONS,
    RAW_WALLETS,
    WALLET_COLUMNS,
    WALLET_REQUESTS,
)
from ledgerloom.sources import explorer
from ledgerloom.sources.parquet import scan
from ledgerloom.sources.scratch import new_scratch_path


def explorer_fetch(
    spark: SparkSession, data_dir: str, transport: explorer.Transport | None = None
) -> DataFrame:
    """Fetch both feeds for every watched wallet and land the raw responses.

    Unless a transport is given, the snapshot's recorded responses are replayed.
    """
    transport = transport or explorer.replay_latest(
        scan(spark, data_dir, EXPLORER_RESPONSES)
    )
    watch_list = registry.build_watch_list(scan(spark, data_dir, RAW_WALLETS))
    return explorer.explorer_fetch(
        watch_list, transport, new_scratch_path(spark, "landing")
    ).select(
        "wallet_address",
        "api_action",
        "response_id",
        "body",
        F.col("body").isNotNull().alias("answered"),
    )


def triage_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify responses as successful, rate-limited, failed or unparseable."""
    return decode.summarize_responses(scan(spark, data_dir, EXPLORER_RESPONSES)).drop(
        "fetched_at"
    )


def decode_native_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid ETH feed items into typed transfers with full wei precision."""
    responses = decode.filter_by_feed(
        scan(spark, data_dir, EXPLORER_RESPONSES), decode.NATIVE_ACTION
    )
    return decode.native_transfers(
        ingest.decode_responses(responses, create_working_store(spark))
    )


def decode_token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid token feed items, scaling each amount by the token's decimals."""
    responses = decode.filter_by_feed(
        scan(spark, data_dir, EXPLORER_RESPONSES), decode.TOKEN_ACTION
    )
    return decode.get_token_transfers(
        ingest.decode_responses(responses, create_working_store(spark))
    )


def ingest_wallet_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all fetched ETH pages and return the raw transactions, deduplicated by hash."""
    raw_store = create_working_store(spark, data_dir)
    ingest.ingest_wallet_fetches(scan(spark, data_dir, EXPLORER_RESPONSES), raw_store)
    return get_current_documents(raw_store.read(RAW_TRANSACTIONS), "hash").drop(
        "doc_id"
    )


def serve_fetch_requests(
    spark: SparkSession, data_dir: str, transport: explorer.Transport | None = None
) -> DataFrame:
    """Process all wallet fetch requests and return each response with the wallet's final state.

    Unless a transport is given, the snapshot's recorded responses are replayed.
    """
    transport = transport or explorer.replay_latest(
        scan(spark, data_dir, EXPLORER_RESPONSES)
    )
    raw_store = create_working_store(spark, data_dir)
    responses = service.serve_fetch_requests(
        scan(spark, data_dir, WALLET_REQUESTS), transport, raw_store
    )
    return service.with_wallet_state(responses.drop("error"), raw_store)


def record_fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each wallet's latest page size and return the raw wallets; `is_new` flags inserts."""
    raw_store = create_working_store(spark, data_dir)
    existing_wallets = get_current_documents(
        raw_store.read(RAW_WALLETS), "address"
    ).withColumn("is_new", F.lit(False))
    updates = ingest.record_fetch_counts(
        scan(spark, data_dir, EXPLORER_RESPONSES), raw_store
    )
    return upsert(existing_wallets, updates, "address").drop("doc_id")


def crawl_native_and_token_transfers(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Upsert both feeds field by field and return the raw transactions, deduplicated by hash."""
    raw_store = create_working_store(spark, data_dir)
    ingest.crawl_transfers(scan(spark, data_dir, EXPLORER_RESPONSES), raw_store, as_of)
    return get_current_documents(raw_store.read(RAW_TRANSACTIONS), "hash").drop(
        "doc_id"
    )


def discover_wallets(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Run a crawl and return the raw wallets, each marked `inserted`, `updated` or `untouched`."""
    raw_store = create_working_store(spark, data_dir)
    ingest.crawl_transfers(scan(spark, data_dir, EXPLORER_RESPONSES), raw_store, as_of)
    is_new = F.col("is_new")
    outcome = F.when(is_new, "inserted").when(~is_new, "updated").otherwise("untouched")
    return (
        get_current_documents(raw_store.read(RAW_WALLETS), "address")
        .join(raw_store.read(ingest.DISCOVERED_WALLETS), "address", "left")
        .select("address", *WALLET_COLUMNS, outcome.alias("outcome"))
    )
