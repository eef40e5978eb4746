"""Streams that keep marts consistent with a full rebuild, even for out-of-order warehouse loads."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.times import utc_now
from ledgerloom.operators import incremental
from ledgerloom.operators import marts as models
from ledgerloom.operators.keyed import matching, anti_join, prefilter_by_keys, union_all
from ledgerloom.operators.staging import stage_wallets
from ledgerloom.plans.marts import (
    REPAIRED_MARKS,
    build_append_write,
    build_repair_write,
    prepare_restage_write,
)
from ledgerloom.schemas import (
    AMOUNT,
    STAGED_TRANSACTION_COLUMNS,
    TIME,
    WALLET_ACTIVITY,
    WEI,
    Table,
)
from ledgerloom.sources.store import Replace, Store, Upsert
from ledgerloom.streaming.batches import Commit, Source, apply_batches

# State for wallet activity: the staged rows and their totals per address, tracked or not.
COUNTED_ROWS = Table(
    "counted_transactions", STAGED_TRANSACTION_COLUMNS, key=("transaction_hash",)
)
ADDRESS_TOTALS = Table(
    "address_totals",
    {
        "wallet_address": "string",
        "actual_tx_count": "bigint",
        "total_sent_eth": AMOUNT,
        "total_received_eth": AMOUNT,
        "volume_whole": WEI,
        "volume_rest": AMOUNT,
        "first_transaction_at": TIME,
        "last_transaction_at": TIME,
    },
    key=("wallet_address",),
)


def stream_marts(
    loads: Source,
    marts: Store,
    clock: Callable[[], datetime] = utc_now,
    interval: str | None = None,
) -> StreamingQuery:
    """For each batch, recompute the affected dates and add new rows to the append table."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        now = clock()
        restage_write = prepare_restage_write(batch_df, marts)
        changes_df = restage_write.rows
        writes = (
            restage_write,
            build_repair_write(changes_df, marts, now),
            build_append_write(changes_df, marts, now),
        )
        commit(*writes, marks=REPAIRED_MARKS)

    return apply_batches(loads, marts, "stream_marts", process_batch, interval)


def stream_wallet_activity(
    loads: Source,
    wallets_df: DataFrame,
    marts: Store,
    clock: Callable[[], datetime] = utc_now,
    interval: str | None = None,
) -> StreamingQuery:
    """For each batch, upsert activity only for the wallets that gain or lose a transaction.

    The first batch after startup rebuilds the table from the stored totals for the warehouse
    wallets in `wallets_df`, so inactive wallets and those registered since the last start get a row.
    """
    staged_wallets_df, is_initialized = stage_wallets(wallets_df), False

    def build_activity(target_wallets_df: DataFrame, totals_df: DataFrame) -> DataFrame:
        return models.wallet_activity(
            models.wallet_transaction_totals(target_wallets_df, totals_df), clock()
        )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        nonlocal is_initialized
        counted_df, stored_totals_df = marts.read(COUNTED_ROWS), marts.read(
            ADDRESS_TOTALS
        )
        restaged_df = incremental.restage(counted_df, batch_df)
        restage_write = marts.prepare(
            Upsert(COUNTED_ROWS, restaged_df), keep=["displaced"]
        )
        retraction_wallets_df = incremental.wallets_with_losses(restage_write.rows)
        updated_totals_df = incremental.updated_address_totals(
            stored_totals_df, counted_df, restage_write.rows
        )
        totals_write = marts.prepare(
            Upsert(ADDRESS_TOTALS, updated_totals_df, retraction_wallets_df)
        )

        affected_df = union_all([totals_write.rows, retraction_wallets_df])
        if is_initialized:
            candidates_df = prefilter_by_keys(
                staged_wallets_df, affected_df, "wallet_address"
            )
            target_wallets_df = matching(candidates_df, affected_df, "wallet_address")
            activity_write = Upsert(
                WALLET_ACTIVITY, build_activity(target_wallets_df, totals_write.rows)
            )
        else:
            unchanged_totals_df = anti_join(
                stored_totals_df, affected_df, "wallet_address"
            )
            all_totals_df = totals_write.rows.unionByName(unchanged_totals_df)
            activity_write = Replace(
                WALLET_ACTIVITY, build_activity(staged_wallets_df, all_totals_df)
            )
        commit(restage_write, totals_write, activity_write)
        is_initialized = True

    return apply_batches(
        loads, marts, "stream_wallet_activity", process_batch, interval
    )
