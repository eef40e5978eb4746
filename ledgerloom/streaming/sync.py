"""Continuously sync the raw store to the warehouse, using stream offsets instead of a cursor."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.times import utc_now
from ledgerloom.operators import warehouse as steps
from ledgerloom.operators.keyed import upsert, matching, prefilter_by_keys
from ledgerloom.operators.warehouse import TRANSACTION_FEED, WALLET_FEED
from ledgerloom.plans.sync import refusals, transaction_merge, wallet_merge
from ledgerloom.schemas import DWH_WALLETS, RAW_WALLETS, Table
from ledgerloom.sources.scratch import ScratchSpace
from ledgerloom.sources.store import Store, Upsert
from ledgerloom.streaming.batches import Commit, Source, apply_batches

# Maps each warehouse row inserted by this stream to its source document.
ROW_SOURCES = Table(
    "streamed_row_sources",
    {"hash": "string", "doc_id": "string", "id": "bigint"},
    key=("hash",),
)
# The last raw store version whose wallets were merged; 0 if the wallet source is not a store.
_WALLET_VERSION_MARK = "stream_sync_wallet_version"

# The raw store, whose commits identify the changed wallets, or a function that reads all wallets.
WalletSource = Store | Callable[[], DataFrame]


def stream_sync(
    document_source: Source,
    wallet_source: WalletSource,
    warehouse: Store,
    clock: Callable[[], datetime] = utc_now,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each batch of transaction documents, plus the wallets changed since the last batch.

    Pre-existing warehouse rows keep their values. A row inserted by the stream is corrected if an
    older document with the same hash arrives later, so the result is independent of arrival order.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        now = clock()
        changed_wallets_df, version = _read_changed_wallets(
            wallet_source, warehouse, now
        )
        with ScratchSpace(warehouse.spark) as scratch:
            merge_write = transaction_merge(batch_df, warehouse, now, scratch)
            if warehouse.has(ROW_SOURCES):
                corrections_df = scratch.table(
                    _build_corrections(batch_df, warehouse.read(ROW_SOURCES), now)
                )
                merge_write = replace(
                    merge_write, rows=upsert(merge_write.rows, corrections_df, "id")
                )
            prepared_write = warehouse.prepare(merge_write, keep=["doc_id"])
        commit(
            prepared_write,
            Upsert(
                ROW_SOURCES, prepared_write.rows.filter(F.col("doc_id").isNotNull())
            ),
            wallet_merge(changed_wallets_df, warehouse, now),
            refusals({WALLET_FEED: changed_wallets_df, TRANSACTION_FEED: batch_df}),
            marks={_WALLET_VERSION_MARK: version},
        )

    return apply_batches(
        document_source, warehouse, "stream_sync", process_batch, interval
    )


def _read_changed_wallets(
    wallet_source: WalletSource, warehouse: Store, as_of: datetime
) -> tuple[DataFrame, int]:
    """Return all documents for changed addresses plus rejected documents, and the version read.

    There is no timestamp filter, so late documents and each address's oldest are always included.
    """
    merged_version = warehouse.mark(_WALLET_VERSION_MARK)
    if is_store := isinstance(wallet_source, Store):
        wallet_source.refresh()
    documents_df = wallet_source.read(RAW_WALLETS) if is_store else wallet_source()
    version = wallet_source.version if is_store else 0
    if merged_version is None:
        return documents_df, version
    if is_store:
        incoming_df = changed_df = wallet_source.written_between(
            RAW_WALLETS, merged_version, version
        )
    else:
        compare_cols = "address", "transaction_count", "last_updated"
        candidates_df = steps.conform_to_warehouse(documents_df, WALLET_FEED, as_of)
        candidates_df = steps.one_offer_per_key(candidates_df, WALLET_FEED).select(
            *compare_cols
        )
        incoming_df = documents_df
        changed_df = candidates_df.subtract(
            warehouse.read(DWH_WALLETS).select(*compare_cols)
        )
    is_rejected = steps.is_refused(WALLET_FEED)
    matched_df = matching(
        prefilter_by_keys(documents_df, changed_df, "address"), changed_df, "address"
    )
    return (
        matched_df.filter(~is_rejected).unionByName(incoming_df.filter(is_rejected)),
        version,
    )


def _build_corrections(
    documents_df: DataFrame, row_sources_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Build corrections for rows that earlier batches inserted from a newer document."""
    candidates_df = steps.conform_to_warehouse(documents_df, TRANSACTION_FEED, as_of)
    existing_df = prefilter_by_keys(
        row_sources_df, candidates_df, "hash"
    ).withColumnRenamed("doc_id", "source_doc_id")
    joined_df = steps.one_offer_per_key(candidates_df, TRANSACTION_FEED).join(
        existing_df, "hash"
    )
    return joined_df.filter(F.col("doc_id") < F.col("source_doc_id"))
