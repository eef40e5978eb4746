"""Data quality checks, anomaly monitors and audits."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import decode
from ledgerloom.operators import marts as models
from ledgerloom.operators.registry import ROUTES, build_watch_list
from ledgerloom.operators.warehouse import read_cursor
from ledgerloom.plans.marts import derive_models, with_source_tables
from ledgerloom.plans.monitoring import monitor_warehouse, record_checks
from ledgerloom.quality import audits, checks, feed, monitors
from ledgerloom.quality.rules import RULE_CHECKS
from ledgerloom.queries.snapshot import (
    RUN_TIME,
    read_staged_transactions,
    staged_wallets,
    create_working_store,
)
from ledgerloom.schemas import (
    DWH_TRANSACTIONS,
    DWH_WALLETS,
    EXPLORER_RESPONSES,
    MONITOR_RUNS,
    RAW_TRANSACTIONS,
    RAW_WALLETS,
    SYNC_STATE,
    WALLET_REQUESTS,
    Table,
)
from ledgerloom.sources.parquet import scan

_TIME = "transaction_timestamp"


def _scan_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[str, DataFrame]:
    return {table.name: scan(spark, data_dir, table) for table in tables}


def quality_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    rules: Sequence[checks.Check] = RULE_CHECKS,
) -> DataFrame:
    """Evaluate `rules` on the warehouse and an initial model build, and record the results."""
    warehouse_tables = scan(spark, data_dir, DWH_WALLETS), scan(
        spark, data_dir, DWH_TRANSACTIONS
    )
    relations = with_source_tables(
        derive_models(*warehouse_tables, as_of), *warehouse_tables
    )
    return record_checks(relations, rules, create_working_store(spark), as_of)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw, warehouse and staging tables."""
    tables = RAW_TRANSACTIONS, RAW_WALLETS, DWH_TRANSACTIONS, DWH_WALLETS
    relations = _scan_tables(spark, data_dir, *tables)
    relations["stg_wallets"] = staged_wallets(spark, data_dir)
    rules = [
        *checks.unique("raw_transactions", "hash"),
        *checks.unique("raw_wallets", "address"),
        *checks.unique("dwh_transactions", "id", "hash"),
        *checks.unique("dwh_wallets", "id", "address"),
        *checks.unique("stg_wallets", "wallet_address"),
    ]
    return checks.list_violations(relations, rules)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse and staged rows with nulls in required columns."""
    relations = _scan_tables(spark, data_dir, DWH_TRANSACTIONS, DWH_WALLETS)
    relations["stg_transactions"] = read_staged_transactions(spark, data_dir)
    rules = [
        *checks.not_null(
            "dwh_wallets", "id", "address", "transaction_count", "loaded_at"
        ),
        *checks.not_null("dwh_transactions", "id", "hash", "loaded_at"),
        *checks.not_null("stg_transactions", _TIME),
    ]
    return checks.list_violations(relations, rules)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find error flags, routes and API actions outside their accepted values."""
    relations = _scan_tables(spark, data_dir, WALLET_REQUESTS, EXPLORER_RESPONSES)
    relations["stg_transactions"] = read_staged_transactions(spark, data_dir)
    rules = [
        checks.accepted_values("stg_transactions", "is_error", [True, False]),
        checks.accepted_values("wallet_requests", "route", ROUTES),
        checks.accepted_values(
            "explorer_responses",
            "api_action",
            [decode.NATIVE_ACTION, decode.TOKEN_ACTION],
        ),
    ]
    return checks.list_violations(relations, rules)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys from facts to wallets and from the warehouse to the raw store."""
    wallets = staged_wallets(spark, data_dir)
    transactions = read_staged_transactions(spark, data_dir)
    wallet_totals = models.wallet_transaction_totals(
        wallets, models.address_totals(transactions)
    )
    activity = models.wallet_activity(wallet_totals, RUN_TIME)
    relations = _scan_tables(spark, data_dir, DWH_WALLETS, RAW_WALLETS) | {
        "stg_wallets": wallets,
        "stg_transactions": transactions,
        "fct_wallet_activity": activity,
        "dim_wallets": models.wallet_dimension(wallets, activity),
    }
    rules = [
        checks.relationship(
            "fct_wallet_activity", "wallet_id", "dim_wallets", "wallet_id"
        ),
        checks.relationship(
            "stg_transactions", "wallet_address", "stg_wallets", "wallet_address"
        ),
        checks.relationship("dwh_wallets", "address", "raw_wallets", "address"),
    ]
    return checks.list_violations(relations, rules)


def anomaly_report(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Run all six anomaly monitors, record the results and return each monitor's status."""
    warehouse_tables = scan(spark, data_dir, DWH_WALLETS), scan(
        spark, data_dir, DWH_TRANSACTIONS
    )
    monitor_runs = scan(spark, data_dir, MONITOR_RUNS)
    return monitor_warehouse(
        *warehouse_tables, monitor_runs, create_working_store(spark), as_of
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in the wallet count at each monitor run."""
    monitor_runs = scan(spark, data_dir, MONITOR_RUNS)
    return monitors.volume_anomalies(
        staged_wallets(spark, data_dir), "added_at", monitor_runs
    )


def freshness_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in the daily maximum gap between consecutive transactions."""
    return monitors.freshness_anomalies(
        read_staged_transactions(spark, data_dir), _TIME
    )


def event_freshness_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Flag anomalies in the age of the latest transaction at the end of each day."""
    return monitors.event_freshness_anomalies(
        read_staged_transactions(spark, data_dir), _TIME, as_of
    )


def all_columns_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in the daily profile metrics of every transaction column."""
    transactions = monitors.rename_to_warehouse_columns(
        read_staged_transactions(spark, data_dir)
    )
    return monitors.all_columns_anomalies(transactions, "tx_timestamp")


def column_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in the daily mean and null count of `value_eth`."""
    return monitors.column_anomalies(
        read_staged_transactions(spark, data_dir), _TIME, "value_eth"
    )


def dimension_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in the active and inactive wallet counts at each monitor run."""
    return monitors.dimension_anomalies(
        staged_wallets(spark, data_dir),
        read_staged_transactions(spark, data_dir),
        scan(spark, data_dir, MONITOR_RUNS),
    )


def reconcile_raw_and_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that are missed by the sync, pending, mismatched or warehouse-only."""
    return audits.reconcile_raw_and_warehouse(
        scan(spark, data_dir, RAW_TRANSACTIONS),
        scan(spark, data_dir, DWH_TRANSACTIONS),
        read_cursor(scan(spark, data_dir, SYNC_STATE)),
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each date's load latency and the count and volume loaded after that day ended."""
    return audits.late_arrival_audit(scan(spark, data_dir, DWH_TRANSACTIONS))


def token_amounts_in_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets whose ETH volume includes crawled token amounts; report native-only volume."""
    return audits.find_token_amounts_in_marts(
        scan(spark, data_dir, RAW_TRANSACTIONS), scan(spark, data_dir, DWH_TRANSACTIONS)
    )


def fetch_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block ranges that polling may have missed because a response hit the page size limit."""
    return feed.fetch_coverage_gaps(scan(spark, data_dir, EXPLORER_RESPONSES))


def unfetched_block_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each wallet's block ranges that need a backfill because no fetched page covers them."""
    return feed.unfetched_block_ranges(scan(spark, data_dir, EXPLORER_RESPONSES))


def page_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ETH transfers that conflict across explorer pages and list the differing columns."""
    responses = decode.filter_by_feed(
        scan(spark, data_dir, EXPLORER_RESPONSES), decode.NATIVE_ACTION
    )
    items = decode.read_items(decode.parse_responses(responses))
    return feed.find_conflicting_transfers(decode.native_transfers(items))


def wallet_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watched wallet's last successful fetch time and failure count since then."""
    watch_list = build_watch_list(scan(spark, data_dir, RAW_WALLETS))
    return feed.get_wallet_fetch_status(
        watch_list, scan(spark, data_dir, EXPLORER_RESPONSES)
    )
