"""Streaming jobs that process incoming explorer responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.times import timestamp_literal
from ledgerloom.operators import decode
from ledgerloom.operators.keyed import matching, filter_new_rows
from ledgerloom.plans.ingest import build_quarantine_writes
from ledgerloom.quality.feed import OUTCOME_COUNTERS, hourly_fetch_health
from ledgerloom.schemas import AMOUNT, TIME, Table
from ledgerloom.sources.scratch import ScratchSpace
from ledgerloom.sources.store import Append, Store, Upsert
from ledgerloom.streaming.batches import Commit, apply_batches

CHANGE_LOG = Table(
    "transfer_change_log",
    {
        "response_id": "bigint",
        "item_index": "int",
        "api_action": "string",
        "hash": "string",
        "wallet_address": "string",
        "from_address": "string",
        "to_address": "string",
        "amount": AMOUNT,
        "gas_used": "bigint",
        "gas_price": "bigint",
        "block_number": "bigint",
        "is_error": "boolean",
        "tx_timestamp": TIME,
        "token_symbol": "string",
        "contract_address": "string",
        "fetched_at": TIME,
    },
)
_UNLOGGED_COLUMNS = ("value_wei", "value_raw", "token_name")
_COUNTERS = ("responses", *OUTCOME_COUNTERS.values(), "item_count")
FETCH_HEALTH = Table(
    "hourly_fetch_health",
    {"hour_start": TIME, "api_action": "string"} | dict.fromkeys(_COUNTERS, "bigint"),
    key=("hour_start", "api_action"),
)
# The responses that each stream has already processed, used to drop late-arriving duplicates.
_SEEN_RESPONSE_COLUMNS = {"response_id": "bigint", "fetched_at": TIME}
LOGGED_RESPONSES = Table("logged_responses", _SEEN_RESPONSE_COLUMNS)
COUNTED_RESPONSES = Table("counted_responses", _SEEN_RESPONSE_COLUMNS)


def stream_ingest(
    responses: DataFrame, raw: Store, interval: str | None = None
) -> StreamingQuery:
    """Append the ETH and token transfers of each new response to the change log."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        new_pages_df = _filter_unseen_pages(
            decode.read_pages(batch_df), batch_df, raw, LOGGED_RESPONSES
        )
        with ScratchSpace(raw.spark) as scratch:
            items_df = scratch.table(
                decode.read_items(new_pages_df).drop(*_UNLOGGED_COLUMNS)
            )
            commit(
                Append(CHANGE_LOG, decode.get_valid_items(items_df)),
                Append(LOGGED_RESPONSES, decode.get_item_responses(items_df)),
                *build_quarantine_writes(items_df),
            )

    return apply_batches(responses, raw, "stream_ingest", process_batch, interval)


def stream_fetch_health(
    responses: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Add each new response to the counters for its fetch hour, however late it arrives."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        new_pages_df = _filter_unseen_pages(
            decode.summarize_responses(batch_df), batch_df, store, COUNTED_RESPONSES
        )
        with ScratchSpace(store.spark) as scratch:
            summaries_df = scratch.table(new_pages_df)
            batch_counts_df = hourly_fetch_health(summaries_df)
            stored_counts_df = matching(
                store.read(FETCH_HEALTH), batch_counts_df, FETCH_HEALTH.key
            )
            sum_exprs = (F.sum(name).alias(name) for name in _COUNTERS)
            hourly_df = (
                batch_counts_df.unionByName(stored_counts_df)
                .groupBy(*FETCH_HEALTH.key)
                .agg(*sum_exprs)
            )
            commit(
                Upsert(FETCH_HEALTH, hourly_df), Append(COUNTED_RESPONSES, summaries_df)
            )

    return apply_batches(
        responses, store, "stream_fetch_health", process_batch, interval
    )


def _filter_unseen_pages(
    pages_df: DataFrame, batch_df: DataFrame, store: Store, seen_table: Table
) -> DataFrame:
    """Drop pages that an earlier batch already processed.

    Duplicates share a `fetched_at`, so files older than the batch's earliest fetch are skipped.
    """
    if not store.has(seen_table):
        return pages_df
    min_fetched_at = batch_df.agg(F.min("fetched_at")).first()[0]
    recent_df = store.read(seen_table).filter(
        F.col("fetched_at") >= timestamp_literal(min_fetched_at)
    )
    return filter_new_rows(pages_df, recent_df, "response_id", batch_df)
