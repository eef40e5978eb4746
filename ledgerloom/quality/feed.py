"""Data quality checks for the explorer feed: fetch failures, coverage gaps and conflicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import floor_time
from ledgerloom.operators.decode import (
    PAGE_SIZE,
    block_number,
    is_native,
    parse_responses,
    succeeded,
    summarize_responses,
)
from ledgerloom.operators.keyed import join_lookup
from ledgerloom.operators.ordered import preceding_max, with_window_measures
from ledgerloom.schemas import TRANSFER_COLUMNS
from ledgerloom.sources.scratch import materialize

# Maps each response outcome to its hourly count column.
OUTCOME_COUNTERS = {
    "ok": "succeeded",
    "rate_limited": "rate_limited",
    "error": "errors",
    "unreadable": "unreadable",
}
# On-chain transfer fields, which do not depend on the wallet that was fetched.
_ON_CHAIN_COLUMNS = (
    *(name for name in TRANSFER_COLUMNS if name != "wallet_address"),
    "tx_timestamp",
)


def _get_page_block_ranges(responses: DataFrame, page_size: int) -> DataFrame:
    """Return the block range and `is_full` flag of each distinct ETH page with a block number."""
    pages = parse_responses(responses.filter(is_native()), ["blockNumber"])
    block_ranges = pages.withColumn(
        "blocks", F.transform("items", block_number)
    ).select(
        "response_id",
        "wallet_address",
        "fetched_at",
        F.array_min("blocks").alias("lowest"),
        F.array_max("blocks").alias("highest"),
        (F.col("item_count") >= page_size).alias("is_full"),
    )
    # Materialize because splitting a skewed wallet key scans its pages more than once.
    return materialize(block_ranges.distinct()).filter(F.col("lowest").isNotNull())


def fetch_coverage_gaps(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return full ETH pages that start above the highest block previously seen for the wallet.

    A fetch reads only the latest page, so transfers between the two blocks may have been missed.
    """
    page_history = with_window_measures(
        _get_page_block_ranges(responses, page_size),
        "wallet_address",
        [F.col("fetched_at"), F.col("response_id")],
        {"last_seen_block": preceding_max(F.col("highest"))},
    )
    return page_history.filter(
        F.col("is_full") & (F.col("lowest") > F.col("last_seen_block"))
    ).select(
        "response_id",
        "wallet_address",
        "fetched_at",
        "last_seen_block",
        F.col("lowest").alias("next_seen_block"),
    )


def unfetched_block_ranges(
    responses: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the block ranges to backfill to complete each wallet's history.

    A full page covers its lowest to highest block; a partial page covers all blocks up to its
    highest. Unlike `fetch_coverage_gaps`, this excludes gaps filled by any page and includes the
    history from block 0 to the oldest page. Both bounds are inclusive because a page can end in
    the middle of a block.
    """
    page_coverage = _get_page_block_ranges(responses, page_size).withColumn(
        "end_block", F.when(F.col("is_full"), F.col("lowest")).otherwise(0)
    )
    cumulative_coverage = with_window_measures(
        page_coverage,
        "wallet_address",
        [F.col("end_block"), F.col("response_id")],
        {"covered_to": preceding_max(F.col("highest"))},
    )
    ranges = cumulative_coverage.select(
        "wallet_address", F.zeroifnull("covered_to").alias("start_block"), "end_block"
    )
    return ranges.filter(F.col("start_block") < F.col("end_block"))


def find_conflicting_transfers(transfers: DataFrame) -> DataFrame:
    """Return hashes that have conflicting versions among the decoded ETH transfers.

    The warehouse keeps the first version it loads, so later corrections are never applied.
    """
    versions = transfers.groupBy("hash", *_ON_CHAIN_COLUMNS).agg(
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
    )

    def has_conflict(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    differing_columns = F.concat_ws(
        ",", *(F.when(has_conflict(name), name) for name in _ON_CHAIN_COLUMNS)
    )
    return (
        versions.groupBy("hash")
        .agg(
            F.count("*").alias("versions"),
            differing_columns.alias("differing_columns"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        .filter(F.col("versions") > 1)
    )


def get_wallet_fetch_status(watch_list: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the last fetch, last success and subsequent failure count per watched `address`."""
    fetches = materialize(summarize_responses(responses.filter(is_native())))
    sort_key = F.struct("fetched_at", "response_id")
    last_success = F.col("last_success")
    successes = fetches.filter(succeeded()).groupBy("wallet_address")
    status = (
        join_lookup(
            fetches,
            successes.agg(F.max(sort_key).alias("last_success")),
            "wallet_address",
        )
        .groupBy("wallet_address")
        .agg(
            F.count("*").alias("fetches"),
            F.max("fetched_at").alias("last_fetch_at"),
            F.max(last_success["fetched_at"]).alias("last_success_at"),
            F.count_if(last_success.isNull() | (sort_key > last_success)).alias(
                "failures_since"
            ),
        )
    )
    wallets = watch_list.select(F.col("address").alias("wallet_address"))
    return wallets.join(status, "wallet_address", "left").fillna(
        0, ["fetches", "failures_since"]
    )


def hourly_fetch_health(response_summaries: DataFrame) -> DataFrame:
    """Count responses by outcome and items returned per hour and feed. All metrics are additive."""
    hour = floor_time(F.col("fetched_at"), 3600).alias("hour_start")
    return response_summaries.groupBy(hour, "api_action").agg(
        F.count("*").alias("responses"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(counter)
            for outcome, counter in OUTCOME_COUNTERS.items()
        ),
        F.sum("item_count").alias("item_count"),
    )
