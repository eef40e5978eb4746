"""Anomaly monitors that aggregate a table into a few short time series and score them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from ledgerloom.functions.amounts import mean, mean_amount
from ledgerloom.functions.times import end_of_day, floor_time, seconds_between
from ledgerloom.operators.calendar import fill_calendar
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.staging import STAGED_NAMES
from ledgerloom.quality.scoring import score_series
from ledgerloom.schemas import AMOUNT
from ledgerloom.sources.scratch import materialize

_DATE_COLUMN = "bucket_date"
_RUN_ORDER = ["started_at", "run_id"]
_COLUMN_METRICS = ("average", "null_count")


def volume_anomalies(df: DataFrame, time_column: str, runs: DataFrame) -> DataFrame:
    """Score the row count as of each monitor run. Rows with a null timestamp count in every run."""
    deltas = df.select(F.col(time_column).alias("time"), F.lit(1).alias("metric_value"))
    return score_series(_cumulative_totals_at_runs(deltas, runs), [], _RUN_ORDER)


def dimension_anomalies(
    wallets: DataFrame, staged: DataFrame, runs: DataFrame
) -> DataFrame:
    """Score the active and inactive wallet counts as of each monitor run.

    A wallet is counted from `added_at` and becomes active when its first row is loaded.
    """
    first_load = F.min(F.struct("loaded_at")).alias("first_load")
    first_loads = staged.groupBy("wallet_address").agg(first_load)
    history = wallets.join(first_loads, "wallet_address", "left")

    def build_delta(time: Column, inactive: int, active: int) -> Column:
        return F.struct(
            time.alias("time"),
            F.lit(inactive).alias("inactive"),
            F.lit(active).alias("active"),
        )

    creation_delta = build_delta(F.col("added_at"), 1, 0)
    activation_delta = build_delta(
        F.greatest("added_at", "first_load.loaded_at"), -1, 1
    )
    deltas = F.array(
        creation_delta, F.when(F.col("first_load").isNotNull(), activation_delta)
    )
    totals = _cumulative_totals_at_runs(
        history.select(F.inline(F.array_compact(deltas))), runs
    )
    wallet_count = F.when(F.col("is_active"), F.col("active")).otherwise(
        F.col("inactive")
    )
    points = totals.withColumn("is_active", F.explode(F.lit([True, False]))).select(
        "run_id", "is_active", "started_at", wallet_count.alias("metric_value")
    )
    return score_series(points, ["is_active"], _RUN_ORDER)


def _cumulative_totals_at_runs(deltas: DataFrame, runs: DataFrame) -> DataFrame:
    """For each run, sum the deltas whose `time` is null or no later than the run's start.

    Each delta is bucketed to the next run on the same day, or to midnight if there is none. This
    allows an equi-join on date and leaves at most one row per run and per day for the running sum.
    """
    metric_columns = [name for name in deltas.columns if name != "time"]
    time = F.col("time")
    start = F.col("started_at")
    previous_start = F.col("earlier_start")
    daily_window = Window.partitionBy(start.cast("date")).orderBy(start)
    run_intervals = runs.select(
        start, F.lag(start).over(daily_window).alias("earlier_start")
    )
    join_condition = [
        time.cast("date") == start.cast("date"),
        time <= start,
        previous_start.isNull() | (time > previous_start),
    ]
    bucketed_deltas = (
        deltas.join(run_intervals, join_condition, "left")
        .groupBy(F.coalesce(start, end_of_day(time.cast("date"))).alias("started_at"))
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    # The default RANGE frame includes all rows with the same timestamp.
    running_window = Window.orderBy("started_at")
    totals = [
        F.coalesce(F.sum(name).over(running_window), F.lit(0)).alias(name)
        for name in metric_columns
    ]
    timeline = union_all([runs.select("run_id", "started_at"), bucketed_deltas])
    return timeline.select("run_id", "started_at", *totals).filter(
        F.col("run_id").isNotNull()
    )


def freshness_anomalies(df: DataFrame, time_column: str) -> DataFrame:
    """Score each day's longest gap between timestamps, assigning each gap to the day it ends.

    Timestamps are rolled up by minute and then by day, keeping each interval's bounds and longest
    gap. No task sorts more than one minute of distinct timestamps.
    """
    time = F.col(time_column)
    intervals = df.filter(time.isNotNull()).select(time).distinct()
    intervals = intervals.select(
        time.alias("first"), time.alias("last"), F.lit(None).alias("gap")
    )

    def compute_max_gap(*partition_by: str) -> Column:
        previous_end = F.lag("last").over(
            Window.partitionBy(*partition_by).orderBy("first")
        )
        return F.greatest("gap", seconds_between(previous_end, F.col("first")))

    for bucket in (floor_time(F.col("first"), 60), F.col("first").cast("date")):
        intervals = (
            intervals.withColumn("bucket", bucket)
            .withColumn("gap", compute_max_gap("bucket"))
            .groupBy("bucket")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.max("gap").alias("gap"),
            )
        )
    gaps = intervals.select(
        F.col("bucket").alias(_DATE_COLUMN), compute_max_gap().alias("gap")
    )
    days = fill_calendar(gaps, _DATE_COLUMN)
    value = F.when(~F.col("is_gap"), F.col("gap"))
    return score_series(
        days.select(_DATE_COLUMN, value.alias("metric_value")), [], [_DATE_COLUMN]
    )


def event_freshness_anomalies(
    df: DataFrame, time_column: str, as_of: datetime
) -> DataFrame:
    """Score the age of the latest row at the end of each day, through the day before `as_of`."""
    return _score_freshness(build_daily_profile(df, time_column, [time_column]), as_of)


def _score_freshness(profile: DataFrame, as_of: datetime) -> DataFrame:
    days = fill_calendar(
        profile, _DATE_COLUMN, through=as_of.date() - timedelta(days=1)
    )
    age = seconds_between(F.col("newest"), end_of_day(F.col(_DATE_COLUMN)))
    return score_series(
        days.select(_DATE_COLUMN, age.alias("metric_value")), [], [_DATE_COLUMN]
    )


def build_column_metrics(column: Column, data_type: DataType) -> dict[str, Column]:
    """Build the aggregate expressions that profile a column of the given type."""
    null_count = F.count("*") - F.count(column)
    metrics = {"null_count": null_count, "null_rate": null_count / F.count("*")}
    if isinstance(data_type, StringType):
        length = F.length(column)
        metrics |= {
            "min_length": F.min(length),
            "max_length": F.max(length),
            "mean_length": mean(length),
            "empty_count": F.count_if(length == 0),
        }
    elif isinstance(data_type, NumericType):
        mean_input = (
            column.cast("decimal(20,0)")
            if isinstance(data_type, IntegralType)
            else column
        )
        double_value = column.cast("double")
        # Force a stddev of exactly 0 for constant values; merging partial aggregates can
        # introduce rounding error.
        has_variance = (F.min(double_value) < F.max(double_value)).cast("int")
        metrics |= {
            "min": F.min(double_value),
            "max": F.max(double_value),
            "mean": (mean_amount if data_type.simpleString() == AMOUNT else mean)(
                mean_input
            ),
            "stddev": F.stddev_samp(double_value) * has_variance,
            "zero_count": F.count_if(double_value == 0),
        }
    return metrics


def build_daily_profile(
    df: DataFrame, time_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each date's latest timestamp (`newest`) and column `metrics` in a single pass."""
    time = F.col(time_column)
    metrics = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(metric).alias("metric"),
            aggregate.cast("double").alias("value"),
        )
        for column in columns
        for metric, aggregate in build_column_metrics(
            F.col(column), df.schema[column].dataType
        ).items()
    ]
    by_day = df.filter(time.isNotNull()).groupBy(time.cast("date").alias(_DATE_COLUMN))
    return by_day.agg(F.max(time).alias("newest"), F.array(*metrics).alias("metrics"))


def all_columns_anomalies(df: DataFrame, time_column: str) -> DataFrame:
    """Score the daily profile of every column."""
    return _score_profile(build_daily_profile(df, time_column, df.columns))


def column_anomalies(
    df: DataFrame,
    time_column: str,
    column: str,
    metrics: Sequence[str] = _COLUMN_METRICS,
) -> DataFrame:
    """Score the selected daily metrics for one column.

    See `build_column_metrics` for the supported metrics; `average` is an alias for `mean`.
    """
    supported = build_column_metrics(F.col(column), df.schema[column].dataType)
    if unknown := [
        name for name in metrics if _get_profile_metric_name(name) not in supported
    ]:
        raise ValueError(f"The column {column} has no metrics named {unknown}.")
    return _score_column(
        build_daily_profile(df, time_column, [column]), column, metrics
    )


def _get_profile_metric_name(metric: str) -> str:
    return "mean" if metric == "average" else metric


def _score_column(
    profile: DataFrame, column: str, metrics: Sequence[str] = _COLUMN_METRICS
) -> DataFrame:
    names = F.array(
        *(
            F.when(F.col("metric") == _get_profile_metric_name(name), name)
            for name in metrics
        )
    )
    points = (
        _build_daily_series(profile)
        .filter(F.col("column_name") == column)
        .drop("column_name")
    )
    selected_points = points.withColumn("metric", F.explode(F.array_compact(names)))
    return score_series(selected_points, ["metric"], [_DATE_COLUMN])


def _score_profile(profile: DataFrame) -> DataFrame:
    return score_series(
        _build_daily_series(profile), ["column_name", "metric"], [_DATE_COLUMN]
    )


def _build_daily_series(profile: DataFrame) -> DataFrame:
    """Build a daily series per column and metric. Empty days get 0 for counts, null otherwise."""
    days = fill_calendar(profile, _DATE_COLUMN).select(
        _DATE_COLUMN, "is_gap", F.inline("metrics")
    )
    value = F.when(~F.col("is_gap"), F.col("value")).when(
        F.col("metric").endswith("_count"), 0.0
    )
    return days.select(
        "column_name", "metric", _DATE_COLUMN, value.alias("metric_value")
    )


@dataclass(frozen=True)
class MonitorInputs:
    """Inputs shared by the monitors: staged wallets, staged transactions and run history."""

    wallets: DataFrame
    staged: DataFrame
    runs: DataFrame
    as_of: datetime
    _profiling: Lock = field(default_factory=Lock, init=False, repr=False)

    def profile(self) -> DataFrame:
        """Return the daily transaction profile, computed once and shared across monitors."""
        with self._profiling:
            return self._profile

    @cached_property
    def _profile(self) -> DataFrame:
        transactions = rename_to_warehouse_columns(self.staged)
        return materialize(
            build_daily_profile(transactions, "tx_timestamp", transactions.columns)
        )


@dataclass(frozen=True)
class Monitor:
    name: str
    severity: str
    score: Callable[[MonitorInputs], DataFrame]


def rename_to_warehouse_columns(staged: DataFrame) -> DataFrame:
    """Restore warehouse column names for reporting, since drift is fixed in the warehouse."""
    return staged.withColumnsRenamed({new: old for old, new in STAGED_NAMES.items()})


_TIME_COLUMN = "transaction_timestamp"
MONITORS = (
    Monitor(
        "volume_anomalies",
        "error",
        lambda m: volume_anomalies(m.wallets, "added_at", m.runs),
    ),
    Monitor(
        "freshness_anomalies",
        "error",
        lambda m: freshness_anomalies(m.staged, _TIME_COLUMN),
    ),
    Monitor(
        "event_freshness_anomalies",
        "warn",
        lambda m: _score_freshness(m.profile(), m.as_of),
    ),
    Monitor("all_columns_anomalies", "warn", lambda m: _score_profile(m.profile())),
    Monitor(
        "column_anomalies", "warn", lambda m: _score_column(m.profile(), "value_eth")
    ),
    Monitor(
        "dimension_anomalies",
        "error",
        lambda m: dimension_anomalies(m.wallets, m.staged, m.runs),
    ),
)
