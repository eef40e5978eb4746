"""Backfill historical transactions of any age from block-range responses."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import timestamp_literal
from ledgerloom.operators import decode, raw_store
from ledgerloom.operators.keyed import (
    assign_row_ids,
    first_per_key,
    highest,
    filter_new_rows,
)
from ledgerloom.operators.warehouse import TRANSACTION_FEED, is_refused
from ledgerloom.plans.ingest import parse_native_items
from ledgerloom.plans.marts import refresh_daily_summary, recompute_summary_dates
from ledgerloom.schemas import (
    AMOUNT,
    DAILY_SUMMARY,
    DWH_TRANSACTIONS,
    FAILED_RESPONSES,
    RAW_TRANSACTIONS,
    TRANSFER_COLUMNS,
    MALFORMED_ITEMS,
    Table,
)
from ledgerloom.sources.scratch import ScratchSpace
from ledgerloom.sources.store import Append, Store, Upsert

# Backfill and polled responses use separate ID sequences, so they need separate quarantine tables.
FAILED_BACKFILLS = replace(FAILED_RESPONSES, name="failed_backfill_responses")
REJECTED_BACKFILL_ITEMS = replace(MALFORMED_ITEMS, name="rejected_backfill_items")
# Rows and volume added per load and date. A load is identified by the warehouse version it created.
BACKFILLED_DATES = Table(
    "backfilled_dates",
    {
        "load_version": "bigint",
        "transaction_date": "date",
        "added_transactions": "bigint",
        "added_volume_eth": AMOUNT,
    },
)
_SUMMARIZED_THROUGH = "backfills_summarized_through"


def load_backfill(
    responses: DataFrame, raw: Store, warehouse: Store, marts: Store, as_of: datetime
) -> None:
    """Upsert raw ETH transfers, load new hashes and recompute the affected summary dates.

    Existing warehouse rows are never updated, even if a response differs. The affected dates are
    committed with the inserts, so a run that fails before the summary update catches up on restart.
    """
    with ScratchSpace(raw.spark) as scratch:
        items = scratch.table(parse_native_items(responses))
        transfers = decode.native_transfers(items)
        documents = raw_store.upsert_raw_transactions(
            raw.read(RAW_TRANSACTIONS), transfers
        )
        raw.commit(
            Upsert(RAW_TRANSACTIONS, documents), *_build_quarantine_writes(items)
        )
        _insert_new_transactions(
            transfers.filter(~is_refused(TRANSACTION_FEED)), warehouse, as_of
        )

    transactions = warehouse.read(DWH_TRANSACTIONS)
    watermark = marts.mark(_SUMMARIZED_THROUGH) or 0
    pending = warehouse.read(BACKFILLED_DATES).filter(F.col("load_version") > watermark)
    if not marts.has(DAILY_SUMMARY):
        refresh_daily_summary(transactions, marts, as_of)
    if dates := [
        day for (day,) in pending.select("transaction_date").distinct().collect()
    ]:
        marks = {_SUMMARIZED_THROUGH: warehouse.version}
        recompute_summary_dates(transactions, dates, marts, as_of, marks)


def _build_quarantine_writes(items: DataFrame) -> list[Upsert]:
    rejected = decode.get_valid_items(items).filter(is_refused(TRANSACTION_FEED))
    rejected = rejected.withColumnRenamed("amount", "value_eth").withColumns(
        {
            "reason": F.lit("too_long"),
            "item": F.to_json(F.struct("hash", *TRANSFER_COLUMNS)),
        }
    )
    return [
        Upsert(
            FAILED_BACKFILLS,
            decode.get_item_responses(items).filter(~decode.succeeded()),
        ),
        Upsert(
            REJECTED_BACKFILL_ITEMS,
            decode.get_invalid_items(items).union(decode.get_invalid_items(rejected)),
        ),
    ]


def _insert_new_transactions(
    transfers: DataFrame, warehouse: Store, as_of: datetime
) -> None:
    existing = warehouse.read(DWH_TRANSACTIONS)
    latest = first_per_key(transfers, "hash", *map(F.desc, raw_store.ARRIVAL_ORDER))
    new_rows = filter_new_rows(latest, existing, "hash", transfers).withColumn(
        "loaded_at", timestamp_literal(as_of)
    )
    rows_with_ids = assign_row_ids(new_rows, "hash", highest(existing, "id"))
    inserts = warehouse.prepare(Upsert(DWH_TRANSACTIONS, rows_with_ids))
    added_by_date = inserts.rows.groupBy(
        F.col("tx_timestamp").cast("date").alias("transaction_date")
    ).agg(
        F.lit(warehouse.version + 1).alias("load_version"),
        F.count("*").alias("added_transactions"),
        F.try_sum("value_eth").alias("added_volume_eth"),
    )
    warehouse.commit(inserts, Append(BACKFILLED_DATES, added_by_date))
