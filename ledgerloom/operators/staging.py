"""Staging layer: rename warehouse columns for the models and deduplicate by transaction hash."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.addresses import validate_address
from ledgerloom.functions.times import EPOCH, timestamp_literal
from ledgerloom.operators.keyed import first_per_key, matching
from ledgerloom.schemas import (
    ADDRESS_COLUMNS,
    STAGED_TRANSACTION_COLUMNS,
    WALLET_COLUMNS,
)
from ledgerloom.sources.scratch import materialize

# Maps warehouse column names to the names used by the models.
STAGED_NAMES = {
    "id": "transaction_id",
    "hash": "transaction_hash",
    "tx_timestamp": "transaction_timestamp",
}


def transaction_date() -> Column:
    """Return the transaction date of a staged row."""
    return F.col("transaction_timestamp").cast("date")


def is_sender() -> Column:
    """Check whether the row's watched wallet sent the transfer."""
    return F.col("from_address") == F.col("wallet_address")


def is_receiver() -> Column:
    """Check whether the row's watched wallet received the transfer."""
    return F.col("to_address") == F.col("wallet_address")


def has_failed() -> Column:
    """Check whether the transfer failed. A null `is_error` is treated as false."""
    return F.col("is_error").eqNullSafe(True)


def load_time(loaded_at: Column) -> Column:
    """Return the timestamp used to rank loads of the same hash; null defaults to the Unix epoch."""
    return F.coalesce(loaded_at, timestamp_literal(EPOCH))


def filter_dated(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("transaction_timestamp").isNotNull())


def filter_dated_with_wallet(staged: DataFrame) -> DataFrame:
    return filter_dated(staged).filter(F.col("wallet_address").isNotNull())


def stage_wallets(wallets: DataFrame) -> DataFrame:
    """Rename wallet columns and lowercase addresses. Case variants are not deduplicated."""
    return wallets.select(
        F.col("id").alias("wallet_id"),
        F.lower("address").alias("wallet_address"),
        *WALLET_COLUMNS,
        "loaded_at",
    )


def validate_wallets(staged: DataFrame) -> DataFrame:
    """Flag malformed addresses. The rows are kept so that the wallet marts still include them."""
    return staged.withColumn(
        "is_valid", validate_address(F.col("wallet_address")).isNotNull()
    )


def get_latest_loads(transactions: DataFrame) -> DataFrame:
    """Return the most recently loaded row per case-sensitive hash, breaking ties by highest ID."""
    return first_per_key(
        transactions, "hash", load_time(F.col("loaded_at")).desc(), F.desc("id")
    )


def standardize_transactions(transactions: DataFrame) -> DataFrame:
    """Rename warehouse columns and lowercase addresses. The hash keeps its case."""
    normalized = transactions.withColumns(
        {name: F.lower(name) for name in ADDRESS_COLUMNS}
    )
    return normalized.withColumnsRenamed(STAGED_NAMES).select(
        *STAGED_TRANSACTION_COLUMNS
    )


def stage_transactions(transactions: DataFrame) -> DataFrame:
    """Return the standardized latest load of each hash, which is the input to every model."""
    return standardize_transactions(get_latest_loads(transactions))


def stage_recent_transactions(transactions: DataFrame, predicate: Column) -> DataFrame:
    """Return the staged rows matching `predicate`, a filter on warehouse columns for new rows.

    The filter cannot be pushed below deduplication, because a non-matching row may supersede a
    matching one. Only rows loaded at the same time or later can do so, which keeps older history
    out of the shuffle. The exception is matching rows with a null load time, whose hashes are
    looked up in the full history.
    """
    loaded_at = F.col("loaded_at")
    candidates = transactions.filter(predicate)
    cutoff = timestamp_literal(candidates.agg(F.min(loaded_at)).first()[0])
    hashes_without_load_time = materialize(
        candidates.filter(loaded_at.isNull()).select("hash")
    )
    recent = transactions.filter(loaded_at.isNull() | (loaded_at >= cutoff))
    older = transactions.filter(
        loaded_at.isNotNull() & (cutoff.isNull() | (loaded_at < cutoff))
    )
    dedup_input = recent.unionByName(matching(older, hashes_without_load_time, "hash"))
    return standardize_transactions(get_latest_loads(dedup_input).filter(predicate))
