"""Daily time series. Each has one row per date, so window size is bounded by the date range."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.times import explode_date_range


def fill_calendar(
    daily_df: DataFrame,
    date_col: str,
    partition_cols: Sequence[str] = (),
    through: date | None = None,
) -> DataFrame:
    """Forward-fill missing dates in each series and extend it to `through`, if given.

    Each added row copies the previous row and has `is_gap` set to true, so the caller can decide
    which values to carry forward and which to reset.
    """
    next_date = F.lead(date_col).over(
        Window.partitionBy(*partition_cols).orderBy(date_col)
    )
    end_date = F.coalesce(
        F.date_sub(next_date, 1), F.greatest(date_col, F.lit(through).cast("date"))
    )
    return (
        daily_df.withColumns({"_from": F.col(date_col), "_until": end_date})
        .withColumn(date_col, explode_date_range(F.col("_from"), F.col("_until")))
        .withColumn("is_gap", F.col(date_col) != F.col("_from"))
        .drop("_from", "_until")
    )
