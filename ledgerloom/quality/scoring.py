"""A three-sigma control chart over metric series (Shewhart, 1931)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASELINE_POINTS = 14
MIN_BASELINE_VALUES = 7
MAX_DEVIATIONS = 3


def score_series(
    points: DataFrame, series_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Score each `metric_value` against the non-null values in its series' previous 14 points.

    A point is anomalous if it is more than three sample standard deviations from the baseline
    mean, or differs at all from a constant baseline. Points with a null value or fewer than seven
    baseline values are not scored. Each series has one point per day or per monitor run,
    regardless of the size of the monitored table.
    """
    window = (
        Window.partitionBy(*series_keys)
        .orderBy(*order_by)
        .rowsBetween(-BASELINE_POINTS, -1)
    )
    value = F.col("metric_value")
    baseline = F.col("baseline")
    baseline_stats = F.struct(
        F.min(value).over(window).alias("least"),
        F.max(value).over(window).alias("greatest"),
        F.avg(value).over(window).alias("mean"),
        F.stddev_samp(value).over(window).alias("stddev"),
    )
    has_min_samples = F.count(value).over(window) >= MIN_BASELINE_VALUES
    # Detect a constant baseline with min == max, as the computed mean can have rounding error.
    is_constant = baseline["least"] == baseline["greatest"]
    mean = F.when(is_constant, baseline["least"]).otherwise(baseline["mean"])
    stddev = F.when(is_constant, 0.0).otherwise(baseline["stddev"])
    exceeds_threshold = (
        F.round(F.try_divide(F.abs(value - mean), stddev), 6) > MAX_DEVIATIONS
    )
    return (
        points.withColumn("metric_value", value.cast("double"))
        .withColumn("baseline", F.when(has_min_samples, baseline_stats))
        .select(
            *points.columns,
            mean.alias("baseline_mean"),
            stddev.alias("baseline_stddev"),
            F.coalesce(exceeds_threshold, value != mean).alias("is_anomaly"),
        )
    )
