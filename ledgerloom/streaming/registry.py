"""Update the raw wallet store from a stream of service requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators import registry
from ledgerloom.operators.keyed import flag_matching, matching, prefilter_by_keys
from ledgerloom.schemas import RAW_WALLETS, TIME, Table
from ledgerloom.sources.store import Store, Upsert
from ledgerloom.streaming.batches import Commit, apply_batches

# Per requested address: its latest registration, earliest fetch, and whether it was stored before
# its first request. These determine the wallet document regardless of request arrival order.
REQUEST_HISTORY = Table(
    "wallet_request_history",
    {
        "address": "string",
        "registered_at": TIME,
        "seen_at": TIME,
        "was_stored": "boolean",
    },
    key=("address",),
)


def stream_wallet_registry(
    requests: DataFrame, raw: Store, interval: str | None = None
) -> StreamingQuery:
    """Reset wallets on their latest registration and insert unknown ones on their first fetch."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        wallets_df = raw.read(RAW_WALLETS)
        incoming_df = registry.aggregate_request_history(batch_df)
        merged_df = _merge_request_history(
            incoming_df, wallets_df, raw.read(REQUEST_HISTORY)
        )
        history_write = raw.prepare(Upsert(REQUEST_HISTORY, merged_df))
        commit(
            history_write,
            Upsert(
                RAW_WALLETS,
                registry.build_wallets_from_history(wallets_df, history_write.rows),
            ),
        )

    return apply_batches(
        requests, raw, "stream_wallet_registry", process_batch, interval
    )


def _merge_request_history(
    incoming_df: DataFrame, wallets_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    stored_df = prefilter_by_keys(wallets_df, incoming_df, "address")
    flagged_df = flag_matching(incoming_df, stored_df, "address", "was_stored")
    return (
        flagged_df.unionByName(
            matching(
                prefilter_by_keys(history_df, incoming_df, "address"),
                incoming_df,
                "address",
            )
        )
        .groupBy("address")
        .agg(
            F.max("registered_at").alias("registered_at"),
            F.min("seen_at").alias("seen_at"),
            F.bool_and("was_stored").alias("was_stored"),
        )
    )
