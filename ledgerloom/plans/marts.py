"""Jobs that build, publish and refresh the ten models derived from the warehouse."""

import operator
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import timestamp_literal
from ledgerloom.operators import incremental, staging, statistics
from ledgerloom.operators import marts as models
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.timeline import transaction_timeline
from ledgerloom.plans.monitoring import record_checks
from ledgerloom.quality.checks import Check
from ledgerloom.quality.rules import RULE_CHECKS
from ledgerloom.schemas import (
    AMOUNT,
    DAILY_SUMMARY,
    DWH_TRANSACTIONS,
    DWH_WALLETS,
    STAGED_TRANSACTION_COLUMNS,
    TRANSACTIONS_APPEND,
    WALLET_ACTIVITY,
    WALLET_DIMENSION,
    Table,
)
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.parquet import create_literal_df
from ledgerloom.sources.scratch import ScratchSpace, materialize
from ledgerloom.sources.store import (
    Append,
    Marks,
    PreparedWrite,
    Replace,
    Store,
    Upsert,
    Write,
)

# Materialization strategy for each stored model; the other six are views.
STORED_MODELS = {
    WALLET_ACTIVITY: "table",
    WALLET_DIMENSION: "table",
    DAILY_SUMMARY: "incremental",
    TRANSACTIONS_APPEND: "incremental",
}
# The staged source rows of the daily summary. Repair and streaming jobs maintain this table to
# determine which dates a load affects.
SUMMARIZED_ROWS = Table(
    "summarized_transactions",
    {**STAGED_TRANSACTION_COLUMNS, "transaction_date": "date"},
    key=("transaction_hash",),
)
_TIMELINE = "ods_transactions"
_REPAIRED_THROUGH = "summary_repaired_through"
# Builds, refreshes and backfills write the summary from rows that no repair has processed. They
# record the earliest date written, and the next repair verifies all dates from that one onward.
_UNVERIFIED_FROM = "summary_unverified_from"
REPAIRED_MARKS = {_UNVERIFIED_FROM: None}
# A model's control total is the sum of the first of these columns present in its schema.
_CONTROL_COLUMNS = ("value_eth", "total_volume_eth", "net_balance_eth")


def derive_models(
    wallets: DataFrame, transactions: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    """Return all ten models as in an initial build, keyed by name in dependency order.

    The transactions are staged once and materialized; everything else is lazy.
    """
    views = _build_views(wallets, materialize(staging.stage_transactions(transactions)))
    activity = models.wallet_activity(views["int_wallet_transactions"], as_of)
    append_rows = incremental.rows_to_append(views["stg_transactions"], None, as_of)
    return views | {
        _TIMELINE: transaction_timeline(views["stg_transactions"]),
        WALLET_ACTIVITY.name: activity,
        WALLET_DIMENSION.name: models.wallet_dimension(views["ods_wallets"], activity),
        DAILY_SUMMARY.name: models.daily_summary(
            views["int_daily_transactions"], as_of
        ),
        TRANSACTIONS_APPEND.name: append_rows,
    }


def _build_views(wallets: DataFrame, staged: DataFrame) -> dict[str, DataFrame]:
    """Build all views except the timeline, which must sample the rows before it can be planned."""
    stg_wallets = staging.stage_wallets(wallets)
    ods_wallets = staging.validate_wallets(stg_wallets).select(*stg_wallets.columns)
    totals = models.wallet_transaction_totals(
        ods_wallets, models.address_totals(staged)
    )
    return {
        "stg_wallets": stg_wallets,
        "stg_transactions": staged,
        "ods_wallets": ods_wallets,
        "int_wallet_transactions": totals,
        "int_daily_transactions": models.daily_transactions(staged),
    }


def _publish_views(
    views: Mapping[str, DataFrame], marts: Store
) -> dict[str, DataFrame]:
    published = {**views, **{table.name: marts.read(table) for table in STORED_MODELS}}
    for name, model in published.items():
        model.createOrReplaceTempView(name)
    return published


def register_statistics_views(
    wallets: DataFrame, transactions: DataFrame
) -> dict[str, DataFrame]:
    """Register `wallet_stats` and `overall_stats` as temp views over the warehouse."""
    views = {
        "wallet_stats": statistics.wallet_stats(wallets, transactions),
        "overall_stats": statistics.overall_stats(wallets, transactions),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def register_model_views(
    wallets: DataFrame, transactions: DataFrame, marts: Store
) -> dict[str, DataFrame]:
    """Register temp views for the warehouse, its statistics and all ten models, without a build.

    The views reflect the current warehouse, while the marts come from the latest build.
    """
    register_statistics_views(wallets, transactions)
    standardized = staging.standardize_transactions(transactions)
    views = _build_views(wallets, staging.stage_transactions(transactions))
    views[_TIMELINE] = transaction_timeline(views["stg_transactions"], standardized)
    return _publish_views(with_source_tables(views, wallets, transactions), marts)


def build_marts(
    wallets: DataFrame,
    transactions: DataFrame,
    marts: Store,
    as_of: datetime,
    checks: Sequence[Check] = RULE_CHECKS,
) -> dict[str, DataFrame]:
    """Publish all models, run quality checks on them and the warehouse, and return the models.

    A single commit overwrites the wallet marts and updates the two incremental marts.
    Every model is then registered as a temp view under its name.
    """
    staged, append_write = _stage_and_append(transactions, marts, as_of)
    views = _build_views(wallets, staged)
    start_date = _get_refresh_start_date(marts)

    def prepare_wallet_marts() -> list[Write]:
        activity = models.wallet_activity(views["int_wallet_transactions"], as_of)
        fact = marts.prepare(Replace(WALLET_ACTIVITY, activity))
        dimension = models.wallet_dimension(views["ods_wallets"], fact.rows)
        return [fact, marts.prepare(Replace(WALLET_DIMENSION, dimension))]

    def prepare_daily_mart() -> list[Write]:
        summary = models.daily_summary(views["int_daily_transactions"], as_of)
        if start_date is not None:
            summary = summary.filter(F.col("transaction_date") >= start_date)
        return [marts.prepare(Upsert(DAILY_SUMMARY, summary))]

    def prepare_append_mart() -> list[Write]:
        return [marts.prepare(append_write)]

    def build_timeline() -> DataFrame:
        return transaction_timeline(views["stg_transactions"])

    steps = (
        build_timeline,
        prepare_wallet_marts,
        prepare_daily_mart,
        prepare_append_mart,
    )
    views[_TIMELINE], *mart_writes = run_in_parallel(marts.spark, operator.call, steps)
    marts.commit(
        *chain.from_iterable(mart_writes),
        marks=_build_unverified_marks(marts, start_date),
    )
    published = _publish_views(views, marts)
    record_checks(
        with_source_tables(published, wallets, transactions), checks, marts, as_of
    )
    return published


def _stage_and_append(
    transactions: DataFrame, marts: Store, as_of: datetime
) -> tuple[DataFrame, Write]:
    """Return the materialized staged rows and the write for the append-only table.

    An initial build appends every staged row, so it uses the same files for both.
    """
    staged = staging.stage_transactions(transactions)
    if marts.has(TRANSACTIONS_APPEND):
        staged = materialize(staged)
        return staged, build_append_write(staged, marts, as_of)
    append_write = marts.prepare(build_append_write(staged, marts, as_of))
    return append_write.rows.select(*STAGED_TRANSACTION_COLUMNS), append_write


def with_source_tables(
    built_models: Mapping[str, DataFrame], wallets: DataFrame, transactions: DataFrame
) -> dict[str, DataFrame]:
    """Return all tables that a check can reference: the models and the two warehouse tables."""
    return {
        DWH_WALLETS.name: wallets,
        DWH_TRANSACTIONS.name: transactions,
        **built_models,
    }


def compute_control_totals(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's materialization, row count and total amount for reconciling layers."""
    materializations = {table.name: kind for table, kind in STORED_MODELS.items()}

    def summarize_model(name: str, model: DataFrame) -> DataFrame:
        amount = next(
            (F.col(column) for column in _CONTROL_COLUMNS if column in model.columns),
            None,
        )
        return model.agg(
            F.lit(name).alias("model"),
            F.lit(materializations.get(name, "view")).alias("kind"),
            F.count("*").alias("row_count"),
            F.try_sum(F.lit(amount).cast(AMOUNT)).alias("control_total"),
        )

    return union_all(summarize_model(name, model) for name, model in published.items())


def refresh_daily_summary(
    transactions: DataFrame, marts: Store, as_of: datetime
) -> None:
    """Upsert the daily summary from its latest stored date onward.

    Earlier dates are not updated for late-arriving rows; `repair_daily_summary` recomputes them.
    """
    if (start_date := _get_refresh_start_date(marts)) is None:
        staged = staging.stage_transactions(transactions)
    else:
        date_filter = F.col("tx_timestamp") >= timestamp_literal(
            datetime.combine(start_date, time())
        )
        staged = staging.stage_recent_transactions(transactions, date_filter)
    summary = models.daily_summary(models.daily_transactions(staged), as_of)
    marts.commit(
        Upsert(DAILY_SUMMARY, summary), marks=_build_unverified_marks(marts, start_date)
    )


def recompute_summary_dates(
    transactions: DataFrame,
    dates: Sequence[date],
    marts: Store,
    as_of: datetime,
    marks: Marks,
) -> None:
    """Recompute and upsert the daily summary for the given dates, which have received new rows."""
    date_filter = F.col("tx_timestamp").cast("date").isin(*dates)
    daily = models.daily_transactions(
        staging.stage_recent_transactions(transactions, date_filter)
    )
    write = Upsert(DAILY_SUMMARY, models.daily_summary(daily, as_of))
    marts.commit(write, marks=marks | _build_unverified_marks(marts, min(dates)))


def append_new_transactions(
    transactions: DataFrame, marts: Store, as_of: datetime
) -> None:
    """Append staged rows with an ID above the mart's maximum. Existing rows are never updated."""
    if (watermark := _get_append_watermark(marts)) is None:
        staged = staging.stage_transactions(transactions)
    else:
        staged = staging.stage_recent_transactions(
            transactions, F.col("id") > watermark
        )
    marts.commit(
        Append(
            TRANSACTIONS_APPEND, incremental.rows_to_append(staged, watermark, as_of)
        )
    )


def build_append_write(staged: DataFrame, marts: Store, as_of: datetime) -> Append:
    """Build the append for already staged rows with an ID above the mart's maximum."""
    rows = incremental.rows_to_append(staged, _get_append_watermark(marts), as_of)
    return Append(TRANSACTIONS_APPEND, rows)


def repair_daily_summary(
    transactions: DataFrame, marts: Store, as_of: datetime
) -> None:
    """Recompute only the dates that gained or lost rows, so the summary matches a full rebuild.

    Warehouse loads are atomic and arrive in time order, so a repair only reads rows loaded at or
    after the previous repair's watermark, plus rows with a null load time. This subset is
    materialized once.
    """
    loaded_at = F.col("loaded_at")
    batch = transactions
    with ScratchSpace(marts.spark) as scratch:
        if watermark := marts.mark(_REPAIRED_THROUGH):
            since = timestamp_literal(datetime.fromisoformat(watermark))
            batch = scratch.table(
                transactions.filter(loaded_at.isNull() | (loaded_at >= since))
            )
        max_loaded_at = (
            batch.filter(loaded_at <= timestamp_literal(as_of))
            .agg(F.max(loaded_at))
            .first()[0]
        )
        restage_write = prepare_restage_write(batch, marts)
    marks = REPAIRED_MARKS | {
        _REPAIRED_THROUGH: max_loaded_at.isoformat() if max_loaded_at else watermark
    }
    marts.commit(
        restage_write, build_repair_write(restage_write.rows, marts, as_of), marks=marks
    )


def prepare_restage_write(batch: DataFrame, marts: Store) -> PreparedWrite:
    """Prepare the upsert that applies a batch's changes to the daily summary's source rows."""
    changes = incremental.restage(marts.read(SUMMARIZED_ROWS), batch)
    # Sort by date so that later repairs can skip other dates using Parquet statistics.
    dated_changes = changes.withColumn("transaction_date", staging.transaction_date())
    write = Upsert(
        SUMMARIZED_ROWS, dated_changes.sortWithinPartitions("transaction_date")
    )
    return marts.prepare(write, keep=["displaced"])


def build_repair_write(changes: DataFrame, marts: Store, as_of: datetime) -> Upsert:
    """Build the upsert that applies restaged rows to the daily summary and deletes empty dates.

    Commit it with `REPAIRED_MARKS`.
    """
    if not (marts.has(SUMMARIZED_ROWS) or marts.has(DAILY_SUMMARY)):
        # Initial build: `changes` holds every row and nothing is replaced, so skip the date lookup.
        summary = models.daily_summary(models.daily_transactions(changes), as_of)
        return Upsert(DAILY_SUMMARY, summary)
    unverified_dates = _get_unverified_dates(marts)
    dates = sorted({*incremental.touched_dates(changes), *unverified_dates})
    rows = incremental.rows_on(dates, marts.read(SUMMARIZED_ROWS), changes)
    summary = models.daily_summary(models.daily_transactions(rows), as_of)
    if unverified_dates:
        summary = _preserve_updated_at(summary, marts.read(DAILY_SUMMARY))
    date_rows = [{"transaction_date": day} for day in dates]
    keys_to_replace = create_literal_df(
        marts.spark, {"transaction_date": "date"}, date_rows
    )
    return Upsert(DAILY_SUMMARY, summary, keys_to_replace)


def _build_unverified_marks(marts: Store, start_date: date | None) -> Marks:
    start_iso = (start_date or date.min).isoformat()
    return {_UNVERIFIED_FROM: min(start_iso, marts.mark(_UNVERIFIED_FROM) or start_iso)}


def _get_unverified_dates(marts: Store) -> list[date]:
    """Return the summary dates that another job may have written since the last repair.

    Before the first repair, all stored dates are unverified.
    """
    since = (
        marts.mark(_UNVERIFIED_FROM)
        if marts.has(SUMMARIZED_ROWS)
        else date.min.isoformat()
    )
    if not since or not marts.has(DAILY_SUMMARY):
        return []
    date_rows = marts.read(DAILY_SUMMARY).select("transaction_date").collect()
    return [day for (day,) in date_rows if day.isoformat() >= since]


def _preserve_updated_at(summary: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep the existing `updated_at` for dates whose measures are unchanged."""
    measures = F.struct(
        *(name for name in DAILY_SUMMARY.columns if name != "updated_at")
    )
    existing = existing.select(
        measures.alias("stored"), F.col("updated_at").alias("built_at")
    )
    joined = summary.join(existing, measures == F.col("stored"), "left")
    return joined.withColumn("updated_at", F.coalesce("built_at", "updated_at"))


def _get_refresh_start_date(marts: Store) -> date | None:
    """Return the latest summarized date, or None if the initial build must process every date."""
    if not marts.has(DAILY_SUMMARY):
        return None
    return incremental.latest_summarized_date(marts.read(DAILY_SUMMARY))


def _get_append_watermark(marts: Store) -> int | None:
    """Return the maximum appended ID, or None if the initial build must process every row."""
    if not marts.has(TRANSACTIONS_APPEND):
        return None
    return incremental.highest_appended_id(marts.read(TRANSACTIONS_APPEND))
