"""Predict which wallets will transact in the coming days so polling can prioritize them."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.learning.logistic import (
    fit_logistic,
    parameter_table,
    probability,
    read_parameters,
    write_parameters,
)
from ledgerloom.operators.staging import filter_dated_with_wallet, transaction_date
from ledgerloom.sources.store import Store

HORIZON_DAYS = 14
PARAMETERS = parameter_table("activity_model")
_LOOKBACK_DAYS = (7, 14, 28)
FEATURES = (
    "log_rows",
    "log_active_days",
    "log_days_idle",
    "log_days_known",
    "overdue",
    *(f"log_active_in_{days}" for days in _LOOKBACK_DAYS),
)


def count_daily_wallet_activity(staged: DataFrame) -> DataFrame:
    """Count transactions per wallet and date. These counts are the model's only input."""
    return (
        filter_dated_with_wallet(staged)
        .groupBy("wallet_address", transaction_date().alias("day"))
        .agg(F.count("*").alias("rows"))
    )


def train_activity_model(
    daily_activity: DataFrame,
    model_store: Store,
    cutoff: date,
    horizon: int = HORIZON_DAYS,
) -> None:
    """Fit and save the model using `count_daily_wallet_activity` rows before `cutoff`.

    Labels come from the last `horizon` days of that history, and features from the earlier days.
    """
    history = daily_activity.filter(F.col("day") < cutoff)
    training_df = _build_feature_snapshot(
        history, cutoff - timedelta(days=horizon), horizon
    )
    parameters = fit_logistic(training_df, FEATURES, "was_active") | {
        "horizon": horizon
    }
    model_store.commit(write_parameters(model_store.spark, PARAMETERS, parameters))


def score_activity(
    daily_activity: DataFrame, model_store: Store, cutoff: date
) -> DataFrame:
    """Return activity probability and actual outcome from `cutoff` on for wallets with history."""
    parameters = read_parameters(model_store, PARAMETERS)
    return _build_feature_snapshot(
        daily_activity, cutoff, int(parameters["horizon"])
    ).select(
        "wallet_address",
        "history_count",
        "last_active_date",
        "was_active",
        probability(parameters, FEATURES).alias("active_probability"),
    )


def _build_feature_snapshot(
    daily_activity: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Build wallet features as of `cutoff`, labeled by activity in the next `horizon` days."""
    age_days = F.date_diff(F.lit(cutoff), "day")
    is_before_cutoff = age_days > 0
    wallet_stats = daily_activity.groupBy("wallet_address").agg(
        F.sum(F.when(is_before_cutoff, F.col("rows"))).alias("history_count"),
        F.max(F.when(is_before_cutoff, F.col("day"))).alias("last_active_date"),
        F.bool_or(age_days.between(1 - horizon, 0)).alias("was_active"),
        F.count_if(is_before_cutoff).alias("active_days"),
        F.max(age_days).alias("days_known"),
        *(
            F.log1p(F.count_if(age_days.between(1, days))).alias(
                f"log_active_in_{days}"
            )
            for days in _LOOKBACK_DAYS
        ),
    )
    days_idle = F.date_diff(F.lit(cutoff), "last_active_date")
    return wallet_stats.filter(F.col("active_days") > 0).withColumns(
        {
            "log_rows": F.log1p("history_count"),
            "log_active_days": F.log1p("active_days"),
            "log_days_idle": F.log1p(days_idle),
            "log_days_known": F.log1p("days_known"),
            # Idle time relative to the average activity gap separates dormant from infrequent use.
            "overdue": F.log1p(days_idle * F.col("active_days") / F.col("days_known")),
        }
    )
