"""Analytics queries for flows, wallet behaviour, the transfer graph and approximate aggregates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import (
    behaviour,
    estimates,
    flows,
    holdings,
    network,
    reach,
    tokens,
)
from ledgerloom.operators import decode, timeline
from ledgerloom.queries.snapshot import (
    RUN_TIME,
    read_staged_transactions,
    staged_wallets,
    read_standardized_transactions,
    create_working_store,
)
from ledgerloom.schemas import EXPLORER_RESPONSES, RAW_TRANSACTIONS
from ledgerloom.sources.parquet import scan
from ledgerloom.sources.store import Upsert


def two_sided_wallet_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wallet flows for both senders and receivers, net of fees and excluding failed amounts."""
    return flows.compute_two_sided_wallet_flows(
        staged_wallets(spark, data_dir), read_staged_transactions(spark, data_dir)
    )


def daily_wallet_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's daily inflow, outflow and net balance, with missing dates filled."""
    return flows.compute_daily_wallet_balances(
        read_staged_transactions(spark, data_dir)
    )


def top_counterparties(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return each wallet's top counterparties by volume, with the amounts sent and received."""
    return flows.get_top_counterparties(
        read_staged_transactions(spark, data_dir), limit
    )


def _read_token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = decode.filter_by_feed(
        scan(spark, data_dir, EXPLORER_RESPONSES), decode.TOKEN_ACTION
    )
    return decode.get_token_transfers(
        decode.read_items(decode.parse_responses(responses))
    )


def wallet_token_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inflow, outflow and net position per wallet and token, deduplicated across pages."""
    return tokens.compute_wallet_token_flows(_read_token_transfers(spark, data_dir))


def token_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage per token contract, flagging those that share a more active token's symbol."""
    return tokens.build_token_catalog(_read_token_transfers(spark, data_dir))


def pass_through_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that forward 90% to 100% of the sender's latest receipt within a day."""
    return holdings.pass_through_transfers(read_staged_transactions(spark, data_dir))


def fifo_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each watched wallet's payments to its receipts in FIFO order, with holding periods."""
    return holdings.fifo_lots(
        staged_wallets(spark, data_dir), read_staged_transactions(spark, data_dir)
    )


def daily_gas_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily total gas fees, failed transaction fees, and weighted and median gas prices."""
    return flows.daily_gas_fees(
        read_staged_transactions(spark, data_dir),
        read_standardized_transactions(spark, data_dir),
    )


def latest_wallet_transactions(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Return the latest `page_size` transactions for each wallet's statement."""
    return timeline.latest_wallet_transactions(
        read_staged_transactions(spark, data_dir), page_size
    )


def wallet_cadence(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return each wallet's transaction frequency statistics and days since its last activity."""
    return behaviour.compute_wallet_activity_stats(
        read_staged_transactions(spark, data_dir), as_of.date()
    )


def wallet_activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each wallet's transactions, splitting on gaps longer than 30 minutes."""
    return behaviour.sessionize_wallet_activity(
        read_staged_transactions(spark, data_dir)
    )


def wallet_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention for wallet cohorts defined by first active week."""
    return behaviour.compute_wallet_cohort_retention(
        read_staged_transactions(spark, data_dir)
    )


def rolling_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 30-day active wallet counts, and new wallets per day."""
    return behaviour.count_rolling_active_wallets(
        read_staged_transactions(spark, data_dir)
    )


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses into the connected components of the transfer graph."""
    return network.cluster_addresses(read_staged_transactions(spark, data_dir))


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's PageRank in the transfer graph to find hubs worth watching."""
    staged = read_staged_transactions(spark, data_dir)
    return network.compute_address_pagerank(staged, staged_wallets(spark, data_dir))


def discovery_hops(spark: SparkSession, data_dir: str, origins: int = 3) -> DataFrame:
    """Return each address's minimum hop count from any of the most active wallets."""
    staged = read_staged_transactions(spark, data_dir)
    return reach.discovery_hops(staged, reach.get_most_active_wallets(staged, origins))


def trace_funds(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Return the earliest time that funds from `source` could reach each address.

    `source` defaults to the most active wallet.
    """
    staged = read_staged_transactions(spark, data_dir)
    return reach.trace_funds(
        staged, source or next(iter(reach.get_most_active_wallets(staged, 1)), None)
    )


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct wallets, senders and receivers per day, week and month from stored sketches."""
    store = create_working_store(spark)
    sketches = estimates.daily_address_sketches(
        read_staged_transactions(spark, data_dir)
    )
    store.commit(Upsert(estimates.DAILY_SKETCHES, sketches))
    return estimates.approx_active_addresses(store.read(estimates.DAILY_SKETCHES))


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail quantiles of transaction value and gas price."""
    return estimates.approx_daily_quantiles(read_staged_transactions(spark, data_dir))


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy hitters: addresses that appear in at least 0.5% of raw transactions."""
    return estimates.approx_heavy_addresses(scan(spark, data_dir, RAW_TRANSACTIONS))
