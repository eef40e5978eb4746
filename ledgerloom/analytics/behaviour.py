"""Wallet activity metrics: cadence, sessions, cohort retention and rolling counts.

Rows are pre-aggregated by wallet and time bucket (second, half hour, day or week). Window functions
run over those buckets, so partition size is bounded by the time range even for very active wallets.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import sanitize_amount
from ledgerloom.functions.times import (
    epoch_seconds,
    floor_time,
    seconds_between,
    whole_seconds_between,
)
from ledgerloom.operators.calendar import fill_calendar
from ledgerloom.operators.staging import filter_dated_with_wallet, transaction_date

_WALLET = "wallet_address"
_TIME = "transaction_timestamp"


def compute_wallet_activity_stats(staged: DataFrame, today: date) -> DataFrame:
    """Compute each wallet's active days, longest streak, exact median and max gap, and dormancy."""
    per_second = (
        filter_dated_with_wallet(staged)
        .groupBy(_WALLET, epoch_seconds(F.col(_TIME)).alias("second"))
        .agg(
            F.count("*").alias("rows"),
            F.min(_TIME).alias("first"),
            F.max(_TIME).alias("last"),
        )
        .withColumn("day", F.col("first").cast("date"))
    )
    intraday_window = Window.partitionBy(_WALLET, "day").orderBy("first")
    # A day's distinct whole-second gaps sum to less than 86,400, so at most 416 are collected.
    per_day = (
        per_second.withColumn("gap", _seconds_since_previous_span(intraday_window))
        .groupBy(_WALLET, "day", "gap")
        .agg(F.count("*").alias("times"), *_span_aggregations())
        .groupBy(_WALLET, "day")
        .agg(
            F.collect_list(F.struct("gap", "times")).alias("gaps"),
            (F.sum("rows") - F.sum("times")).alias("within_a_second"),
            *_span_aggregations(),
        )
    )

    daily_window = Window.partitionBy(_WALLET).orderBy("day")
    is_consecutive_day = F.date_diff("day", F.lag("day").over(daily_window)).eqNullSafe(
        1
    )
    extra_gap_counts = F.array(
        F.struct(
            F.col("overnight").alias("gap"), F.lit(1).cast("bigint").alias("times")
        ),
        F.struct(
            F.lit(0).cast("bigint").alias("gap"),
            F.col("within_a_second").alias("times"),
        ),
    )
    gap_histogram = (
        per_day.withColumn("overnight", _seconds_since_previous_span(daily_window))
        .withColumn("streak_start", F.when(~is_consecutive_day, F.col("day")))
        .withColumn(
            "streak", F.date_diff("day", F.max("streak_start").over(daily_window)) + 1
        )
        .select(
            "*",
            F.posexplode(F.concat(extra_gap_counts, "gaps")).alias("entry", "tally"),
        )
        .withColumn("gap", F.when(F.col("tally.times") > 0, F.col("tally.gap")))
    )

    freq = F.when(F.col("gap").isNotNull(), F.col("tally.times"))
    by_wallet = Window.partitionBy(_WALLET)
    in_upper_half = 2 * F.sum(freq).over(by_wallet.orderBy("gap")) >= F.sum(freq).over(
        by_wallet
    )
    is_first_entry = F.col("entry") == 0
    return (
        gap_histogram.withColumn("in_upper_half", in_upper_half)
        .groupBy(_WALLET)
        .agg(
            F.sum(F.when(is_first_entry, F.col("rows"))).alias("transaction_count"),
            F.count_if(is_first_entry).alias("active_days"),
            F.max("streak").cast("bigint").alias("longest_streak_days"),
            F.min(F.when(F.col("in_upper_half"), F.col("gap"))).alias(
                "median_gap_seconds"
            ),
            F.max("gap").alias("max_gap_seconds"),
            F.date_diff(F.lit(today), F.max("day"))
            .cast("bigint")
            .alias("dormant_days"),
        )
    )


def _seconds_since_previous_span(window: WindowSpec) -> Column:
    return whole_seconds_between(F.lag("last").over(window), F.col("first"))


def _span_aggregations() -> list[Column]:
    return [
        F.sum("rows").alias("rows"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]


def sessionize_wallet_activity(
    staged: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each wallet's transactions into sessions separated by gaps longer than `max_gap`.

    Rows in the same time bucket of length `max_gap` always share a session, so only the
    aggregated buckets need to be sorted.
    """
    max_gap_seconds = int(max_gap.total_seconds())
    buckets = (
        filter_dated_with_wallet(staged)
        .groupBy(_WALLET, floor_time(F.col(_TIME), max_gap_seconds).alias("interval"))
        .agg(
            F.min(_TIME).alias("started_at"),
            F.max(_TIME).alias("ended_at"),
            F.count("*").alias("transaction_count"),
            F.count_if("is_error").alias("failed_count"),
            F.sum(sanitize_amount(F.col("value_eth"))).alias("volume_eth"),
        )
    )
    window = Window.partitionBy(_WALLET).orderBy("started_at")
    gap_seconds = seconds_between(F.lag("ended_at").over(window), F.col("started_at"))
    return (
        buckets.withColumn("after_pause", gap_seconds > max_gap_seconds)
        .withColumn("burst", F.count_if("after_pause").over(window))
        .groupBy(_WALLET, "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("failed_count").alias("failed_count"),
            F.sum("volume_eth").alias("volume_eth"),
        )
        .drop("burst")
    )


def compute_wallet_cohort_retention(staged: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts keyed by the Monday of the first active week."""
    week = F.col("week")
    weekly_counts = (
        filter_dated_with_wallet(staged)
        .select(_WALLET, F.trunc(transaction_date(), "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min(week).over(Window.partitionBy(_WALLET)))
        .groupBy("cohort_week", week)
        .agg(F.count("*").alias("wallets"))
    )
    cohorts = (
        weekly_counts.groupBy("cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(week, "wallets"))).alias(
                "by_week"
            ),
            F.max(week).alias("last_week"),
        )
        .withColumn("last_week", F.max("last_week").over(Window.partitionBy()))
    )
    week_offsets = F.sequence(
        F.lit(0), (F.date_diff("last_week", "cohort_week") / 7).cast("int")
    )
    cohort_size = F.col("by_week")[F.col("cohort_week")]
    retained_count = F.coalesce(
        F.try_element_at(
            "by_week", F.date_add("cohort_week", 7 * F.col("week_offset"))
        ),
        F.lit(0),
    )
    return cohorts.withColumn("week_offset", F.explode(week_offsets)).select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        retained_count.alias("active_wallets"),
        (retained_count / cohort_size).alias("retention"),
    )


def count_rolling_active_wallets(
    staged: DataFrame, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return exact daily counts of new wallets and of wallets active in each trailing window.

    `spans` gives the window lengths in days. To avoid exploding each active day into every window
    that contains it, counts are a cumulative sum of deltas: +1 on a wallet's active day, and -1
    when that day leaves the window or the wallet is next active, whichever comes first.
    """
    day = F.col("activity_date")
    window = Window.partitionBy(_WALLET).orderBy(day)
    gap_counts = (
        filter_dated_with_wallet(staged)
        .select(_WALLET, transaction_date().alias("activity_date"))
        .distinct()
        .select(
            day,
            F.least(
                F.date_diff(F.lead(day).over(window), day), F.lit(max(spans))
            ).alias("pause"),
            F.lag(day).over(window).isNull().alias("is_first"),
        )
        .groupBy(day, "pause")
        .agg(
            F.count("*").alias("wallets"), F.count_if("is_first").alias("first_timers")
        )
    )
    # Span 0 represents the active day itself, when wallets enter every window.
    is_entering = F.col("span") == 0

    def sum_wallets_where(condition: Column, column: str = "wallets") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    daily_deltas = (
        gap_counts.withColumn("span", F.explode(F.lit([0, *spans])))
        .groupBy(F.date_add(day, F.least("span", "pause")).alias("activity_date"))
        .agg(
            sum_wallets_where(is_entering).alias("entering"),
            sum_wallets_where(is_entering, "first_timers").alias("new_wallets"),
            *(
                sum_wallets_where(F.col("span") == span).alias(f"leaving_{span}")
                for span in spans
            ),
        )
    )

    def zero_if_gap(count: Column) -> Column:
        return F.when(F.col("is_gap"), 0).otherwise(count)

    cumulative_window = Window.orderBy(day)
    active_counts = [
        F.sum(zero_if_gap(F.col("entering") - F.col(f"leaving_{span}")))
        .over(cumulative_window)
        .alias(f"active_{span}d")
        for span in spans
    ]
    last_day = F.max(F.when(zero_if_gap(F.col("entering")) > 0, day)).over(
        Window.partitionBy()
    )
    return (
        fill_calendar(daily_deltas, "activity_date")
        .withColumn("new_wallets", zero_if_gap(F.col("new_wallets")))
        .select(day, *active_counts, "new_wallets", last_day.alias("end"))
        .filter(day <= F.col("end"))
        .drop("end")
    )
