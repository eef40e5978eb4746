"""Jobs that train the ML models and use the saved models to score later loads."""

from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.learning import activity, failures, segments
from ledgerloom.operators.staging import stage_transactions, transaction_date
from ledgerloom.schemas import Table
from ledgerloom.sources.scratch import ScratchSpace
from ledgerloom.sources.store import Replace, Store

FAILURE_SCORES = Table(
    "failure_scores",
    {
        "transaction_id": "bigint",
        "is_error": "boolean",
        "failure_probability": "double",
    },
)
ACTIVITY_FORECAST = Table(
    "activity_forecast",
    {
        "wallet_address": "string",
        "last_active_date": "date",
        "active_probability": "double",
    },
)
WALLET_SEGMENTS = Table(
    "wallet_segments",
    {
        "wallet_address": "string",
        **dict.fromkeys(segments.FEATURES, "double"),
        "segment": "int",
    },
)
_TRAINED_BEFORE = "models_trained_before"


def train_models(transactions: DataFrame, model_store: Store, today: date) -> None:
    """Fit and save the failure, activity and segment models on the transactions before `today`."""
    with ScratchSpace(model_store.spark) as scratch:
        history = scratch.table(
            stage_transactions(transactions).filter(transaction_date() < today)
        )
        failures.train_failure_model(history, model_store)
        activity.train_activity_model(
            activity.count_daily_wallet_activity(history), model_store, today
        )
        segments.train_segments(
            scratch.table(segments.build_wallet_features(history)), model_store
        )
    model_store.commit(marks={_TRAINED_BEFORE: today.isoformat()})


def score_ledger(transactions: DataFrame, model_store: Store, today: date) -> None:
    """Publish wallet segments, activity forecasts and transaction failure scores.

    Failure scores cover only transactions on or after the training cutoff.
    """
    if not (training_cutoff := model_store.mark(_TRAINED_BEFORE)):
        raise LookupError(f"No models have been trained in {model_store.root}.")
    with ScratchSpace(model_store.spark) as scratch:
        staged = scratch.table(stage_transactions(transactions))
        unseen = staged.filter(
            transaction_date() >= date.fromisoformat(training_cutoff)
        )
        daily_activity = activity.count_daily_wallet_activity(staged)
        features = segments.build_wallet_features(staged)
        model_store.commit(
            Replace(FAILURE_SCORES, failures.score_failures(unseen, model_store)),
            Replace(
                ACTIVITY_FORECAST,
                activity.score_activity(daily_activity, model_store, today),
            ),
            Replace(WALLET_SEGMENTS, segments.assign_segments(features, model_store)),
        )
