"""Queries that load the warehouse and report its statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import from_wei, zero_if_null, to_wei
from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.times import timestamp_literal
from ledgerloom.operators import listings, registry, statistics
from ledgerloom.operators import warehouse as steps
from ledgerloom.operators.keyed import join_lookup, union_all
from ledgerloom.plans import backfill, cycles, marts, relational, search, sync
from ledgerloom.queries.snapshot import (
    RUN_TIME,
    publish_and_read,
    with_prior_id,
    create_working_store,
)
from ledgerloom.schemas import (
    ADDRESS_COLUMNS,
    BACKFILL_RESPONSES,
    DAILY_SUMMARY,
    DWH_TRANSACTIONS,
    DWH_WALLETS,
    EXPLORER_RESPONSES,
    RAW_TRANSACTIONS,
    RAW_WALLETS,
    REJECTED_DOCUMENTS,
    SYNC_STATE,
    WALLET_ACTIVITY,
    WALLET_REQUESTS,
    Table,
)
from ledgerloom.sources.explorer import replay_all
from ledgerloom.sources.parquet import create_literal_df, scan
from ledgerloom.sources.relational import BATCH_SIZE, RelationalTable, embedded_database

CYCLE_REPORT = Table(
    "cycle_report",
    {
        "wallets_triggered": "bigint",
        "wallets_loaded": "bigint",
        "transactions_loaded": "bigint",
        "total_wallets": "bigint",
        "total_transactions": "bigint",
        "total_volume_eth": "decimal(38,4)",
        "avg_value_eth": "decimal(38,6)",
        "unique_wallets": "bigint",
        "recently_loaded": "bigint",
    },
)


def _scan_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return scan(spark, data_dir, RAW_WALLETS), scan(spark, data_dir, RAW_TRANSACTIONS)


def _scan_warehouse_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return scan(spark, data_dir, DWH_WALLETS), scan(spark, data_dir, DWH_TRANSACTIONS)


def incremental_sync(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Sync raw documents newer than the cursor and return the warehouse transactions."""
    warehouse = create_working_store(spark, data_dir)
    before_df = warehouse.read(DWH_TRANSACTIONS)
    sync.incremental_sync(*_scan_raw_tables(spark, data_dir), warehouse, as_of)
    return with_prior_id(warehouse.read(DWH_TRANSACTIONS), before_df, "hash")


def full_reload(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Merge all raw documents and return the warehouse transactions."""
    warehouse = create_working_store(spark, data_dir)
    before_df = warehouse.read(DWH_TRANSACTIONS)
    sync.full_reload(*_scan_raw_tables(spark, data_dir), warehouse, as_of)
    return with_prior_id(warehouse.read(DWH_TRANSACTIONS), before_df, "hash")


def merge_wallets(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Merge all raw wallet documents and return the warehouse wallets."""
    warehouse = create_working_store(spark, data_dir)
    before_df = warehouse.read(DWH_WALLETS)
    sync.merge_wallets(scan(spark, data_dir, RAW_WALLETS), warehouse, as_of)
    return with_prior_id(warehouse.read(DWH_WALLETS), before_df, "address")


def fetch_and_sync_cycle(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    list_limit: int = 0,
    fetch_limit: int = 0,
) -> DataFrame:
    """Replay all recorded pages for the watched wallets in one full cycle and return its report."""
    report = cycles.fetch_and_sync_cycle(
        replay_all(scan(spark, data_dir, EXPLORER_RESPONSES)),
        raw=create_working_store(spark, data_dir),
        warehouse=create_working_store(spark, data_dir),
        as_of=as_of,
        list_limit=list_limit,
        fetch_limit=fetch_limit,
    )
    row = {
        "wallets_triggered": report.wallets_triggered,
        "wallets_loaded": report.sync.loaded(RAW_WALLETS),
        "transactions_loaded": report.sync.loaded(RAW_TRANSACTIONS),
        **report.sync.statistics,
    }
    return publish_and_read(
        CYCLE_REPORT, create_literal_df(spark, CYCLE_REPORT.columns, [row])
    )


def warehouse_rejects(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the raw documents that the warehouse would reject, with the rejection reason."""
    store = create_working_store(spark)
    sync.screen_documents(*_scan_raw_tables(spark, data_dir), store, as_of)
    return store.read(REJECTED_DOCUMENTS).drop("document")


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next sync's extracted, rejected, inserted and matched counts and new cursor."""
    return steps.load_metrics(
        {feed: scan(spark, data_dir, feed.source) for feed in steps.FEEDS},
        {feed: scan(spark, data_dir, feed.target) for feed in steps.FEEDS},
        steps.read_cursor(scan(spark, data_dir, SYNC_STATE)),
    )


def relational_batch_load(
    spark: SparkSession,
    data_dir: str,
    table: RelationalTable | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Load transactions into a relational table, deduplicated by hash, and read it back.

    If `table` is omitted, a new embedded database is used, which requires a local Spark session.
    """
    table = table or RelationalTable(embedded_database(spark))
    table.load(scan(spark, data_dir, DWH_TRANSACTIONS), batch_size)
    return table.scan(spark)


def relational_warehouse_sync(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    database: relational.Database | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Merge all raw documents into a relational warehouse and return its wallets with statistics.

    The database is seeded with the snapshot's warehouse tables. If `database` is omitted, a new
    embedded database is used, which requires a local Spark session.
    """
    database = database or relational.Database.at(embedded_database(spark))
    wallets, transactions = _scan_warehouse_tables(spark, data_dir)
    database.wallets.load(wallets, batch_size)
    database.transactions.load(transactions, batch_size)
    tables = relational.sync_database(
        *_scan_raw_tables(spark, data_dir),
        database,
        create_working_store(spark),
        as_of,
        batch_size,
    )
    loaded = tables[DWH_TRANSACTIONS.name].filter(
        F.col("loaded_at") == timestamp_literal(as_of)
    )
    balances = tables[WALLET_ACTIVITY.name].select(
        F.col("wallet_id").alias("id"), "net_balance_eth"
    )
    merged_wallets = with_prior_id(tables[DWH_WALLETS.name], wallets, "address")
    return (
        merged_wallets.join(tables["wallet_stats"].drop("transaction_count"), "address")
        .join(
            loaded.groupBy(F.col("wallet_address").alias("address")).count(),
            "address",
            "left",
        )
        .join(balances, "id")
        .select(
            *merged_wallets.columns,
            "actual_tx_count",
            F.coalesce("count", F.lit(0)).alias("loaded_tx_count"),
            "total_sent_eth",
            "total_received_eth",
            "net_balance_eth",
        )
    )


def load_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Load backfill pages and return the daily summary with the count and volume added per date."""
    raw_store = create_working_store(spark, data_dir)
    warehouse = create_working_store(spark, data_dir)
    summary_store = create_working_store(spark)
    marts.refresh_daily_summary(warehouse.read(DWH_TRANSACTIONS), summary_store, as_of)
    responses = scan(spark, data_dir, BACKFILL_RESPONSES)
    backfill.load_backfill(responses, raw_store, warehouse, summary_store, as_of)
    daily_deltas = warehouse.read(backfill.BACKFILLED_DATES)
    return (
        summary_store.read(DAILY_SUMMARY)
        .join(daily_deltas, "transaction_date", "left")
        .select(
            "transaction_date",
            F.coalesce("added_transactions", F.lit(0)).alias("added_transactions"),
            zero_if_null(F.col("added_volume_eth")).alias("added_volume_eth"),
            "transaction_count",
            "unique_wallets",
            "total_volume_eth",
            "failed_transactions",
        )
    )


def lookup_transactions(
    spark: SparkSession,
    data_dir: str,
    blocks: tuple[int, int] = (41_100_000, 41_150_399),
) -> DataFrame:
    """Return transactions matching the lookup addresses in each role, and those in a block range."""
    store = create_working_store(spark)
    search.index_for_search(*_scan_warehouse_tables(spark, data_dir), store)
    lookups = registry.normalize_requests(
        scan(spark, data_dir, WALLET_REQUESTS), "lookup"
    )
    addresses = lookups.select("address").filter("address <> ''")
    matches = {
        role: search.find_by_addresses(store, role, addresses) for role in search.ROLES
    }
    matches["block"] = search.find_by_blocks(store, *blocks)
    return union_all(
        df.select(F.lit(lookup_kind).alias("lookup_kind"), *DWH_TRANSACTIONS.columns)
        for lookup_kind, df in matches.items()
    )


def wallet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-wallet transaction counts and ETH sent and received, from the tables as stored."""
    return statistics.wallet_stats(*_scan_warehouse_tables(spark, data_dir))


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's wallet and transaction counts and its total and average value."""
    return statistics.overall_stats(*_scan_warehouse_tables(spark, data_dir))


def load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sync and reload statistics as of the latest warehouse load."""
    wallets, transactions = _scan_warehouse_tables(spark, data_dir)
    max_loaded_at = transactions.agg(F.max("loaded_at")).scalar()
    return statistics.load_statistics(wallets, transactions, max_loaded_at)


def top_wallets(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the watched wallets with the highest transaction volume."""
    return listings.top_wallets(scan(spark, data_dir, DWH_TRANSACTIONS), limit)


def amounts_to_wei(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each amount to integer wei and back to ETH without losing precision."""
    return (
        scan(spark, data_dir, DWH_TRANSACTIONS)
        .select("id", to_wei(F.col("value_eth")).alias("value_wei"))
        .withColumn("restored_eth", from_wei(F.col("value_wei")))
    )


def add_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's surrogate key (wallet, sender, receiver) and the key's lowest id."""
    key = surrogate_key(*map(F.col, ADDRESS_COLUMNS)).alias("surrogate_key")
    keyed_df = scan(spark, data_dir, DWH_TRANSACTIONS).select("id", key)
    first_ids = keyed_df.groupBy("surrogate_key").agg(F.min("id").alias("first_id"))
    return join_lookup(keyed_df, first_ids, "surrogate_key")
