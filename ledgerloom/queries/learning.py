"""Queries that train models on a snapshot's historical data, save them and score later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.learning import activity, failures, segments, unusual
from ledgerloom.operators.staging import transaction_date
from ledgerloom.queries.snapshot import read_staged_transactions, create_working_store
from ledgerloom.sources.scratch import materialize

# Default start dates of the two forecasts' holdout periods; override with `cutoff`.
FAILURE_CUTOFF = date(2024, 3, 1)
ACTIVITY_CUTOFF = date(2024, 3, 11)


def predict_failed_transactions(
    spark: SparkSession, data_dir: str, cutoff: date = FAILURE_CUTOFF
) -> DataFrame:
    """Train on transactions before `cutoff` and predict failure probabilities for the rest."""
    staged = materialize(
        read_staged_transactions(spark, data_dir).select(*failures.INPUT_COLUMNS)
    )
    model_store = create_working_store(spark)
    failures.train_failure_model(
        staged.filter(transaction_date() < cutoff), model_store
    )
    return failures.score_failures(
        staged.filter(transaction_date() >= cutoff), model_store
    )


def predict_wallet_activity(
    spark: SparkSession, data_dir: str, cutoff: date = ACTIVITY_CUTOFF
) -> DataFrame:
    """Train on data before `cutoff` and predict which wallets transact in the next two weeks."""
    daily_activity = materialize(
        activity.count_daily_wallet_activity(read_staged_transactions(spark, data_dir))
    )
    model_store = create_working_store(spark)
    activity.train_activity_model(daily_activity, model_store, cutoff)
    return activity.score_activity(daily_activity, model_store, cutoff)


def wallet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wallets into five segments by activity, volume, direction and failures."""
    features = materialize(
        segments.build_wallet_features(read_staged_transactions(spark, data_dir))
    )
    model_store = create_working_store(spark)
    segments.train_segments(features, model_store)
    return segments.assign_segments(features, model_store)


def unusual_transfer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transfer's deviation from its wallet's usual amounts, counterparties and hours."""
    return unusual.score_transfer_anomalies(read_staged_transactions(spark, data_dir))
