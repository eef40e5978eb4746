"""Predict transaction failures from information available before execution.

Features cover the receiver's failure history, the gas price relative to the daily average, and the
amount. Gas used is excluded because it is only known after execution. Training and scoring scan
their input several times, so materialize the staged rows first.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import sanitize_amount
from ledgerloom.learning.logistic import (
    fit_logistic,
    parameter_table,
    probability,
    read_parameters,
    write_parameters,
)
from ledgerloom.operators.keyed import join_lookup
from ledgerloom.operators.staging import transaction_date
from ledgerloom.schemas import Table
from ledgerloom.sources.store import Replace, Store

PARAMETERS = parameter_table("failure_model")
RECEIVER_STATS = Table(
    "failure_model_receivers",
    {"receiver": "string", "seen": "bigint", "failed": "bigint"},
)
INPUT_COLUMNS = (
    "transaction_id",
    "transaction_timestamp",
    "to_address",
    "gas_price",
    "value_eth",
    "is_error",
)
FEATURES = ("receiver_risk", "relative_price", "moves_no_value", "log_value")

_FOLDS = 5
# Smoothing pseudo-counts that shrink small groups toward the global mean.
_RECEIVER_PRIOR_ROWS = 20
_DAY_PRIOR_ROWS = 10
# Clip log prices to within 1.5 of the daily mean; more extreme values add no signal.
_PRICE_BOUND = 1.5


def train_failure_model(staged: DataFrame, model_store: Store) -> None:
    """Fit and save the model using staged rows with a non-null `is_error` label."""
    labeled = staged.filter(F.col("is_error").isNotNull())
    fold = F.pmod(F.xxhash64("transaction_id"), F.lit(_FOLDS))
    observations = _prepare_observations(labeled).withColumn("fold", fold)
    global_stats = observations.agg(
        F.count("*"), F.count_if("is_error"), F.avg("log_price")
    )
    total, failed, mean_log_price = global_stats.first()
    priors = {
        "base_rate": (failed + 1) / (total + 2),
        "price_level": mean_log_price or 0.0,
    }

    fold_stats = observations.groupBy("receiver", "fold").agg(
        F.count("*").alias("seen"), F.count_if("is_error").alias("failed")
    )
    receiver_stats = fold_stats.groupBy("receiver").agg(
        F.sum("seen").alias("seen"),
        F.sum("failed").alias("failed"),
        F.collect_list(F.struct("fold", "seen", "failed")).alias("folds"),
    )
    # Use out-of-fold target encoding so a row's own label does not leak into its features.
    out_of_fold_stats = receiver_stats.withColumn("own", F.explode("folds")).select(
        "receiver",
        "own.fold",
        *(
            (F.col(name) - F.col("own")[name]).alias(name)
            for name in ("seen", "failed")
        ),
    )
    training_df = _with_features(
        observations, out_of_fold_stats, ["receiver", "fold"], priors
    )
    parameters = priors | fit_logistic(training_df, FEATURES, "is_error")
    model_store.commit(
        write_parameters(model_store.spark, PARAMETERS, parameters),
        Replace(RECEIVER_STATS, receiver_stats),
    )


def score_failures(staged: DataFrame, model_store: Store) -> DataFrame:
    """Return each staged row's actual label and its failure probability from the saved model."""
    parameters = read_parameters(model_store, PARAMETERS)
    observations = _prepare_observations(staged)
    return _with_features(
        observations, model_store.read(RECEIVER_STATS), ["receiver"], parameters
    ).select(
        "transaction_id",
        "is_error",
        probability(parameters, FEATURES).alias("failure_probability"),
    )


def _prepare_observations(staged: DataFrame) -> DataFrame:
    value = F.col("value_eth")
    return staged.select(
        "transaction_id",
        "is_error",
        transaction_date().alias("day"),
        F.coalesce("to_address", F.lit("")).alias("receiver"),
        F.log("gas_price").alias("log_price"),
        value.eqNullSafe(0).cast("double").alias("moves_no_value"),
        F.log1p(sanitize_amount(value)).alias("log_value"),
    )


def _with_features(
    observations: DataFrame,
    receiver_stats: DataFrame,
    join_keys: list[str],
    priors: dict[str, float],
) -> DataFrame:
    base_rate = priors["base_rate"]
    price_count = F.count("log_price")
    mean_log_price = _smoothed_mean(
        F.sum("log_price"), price_count, priors["price_level"], _DAY_PRIOR_ROWS
    )
    daily_prices = observations.groupBy("day").agg(mean_log_price.alias("day_level"))
    failure_rate = _smoothed_mean(
        F.col("failed"), F.col("seen"), base_rate, _RECEIVER_PRIOR_ROWS
    )
    relative_price = F.coalesce(F.col("log_price") - F.col("day_level"), F.lit(0.0))
    # Daily prices have one row per date, so they are small enough to broadcast.
    return join_lookup(
        observations.join(F.broadcast(daily_prices), "day", "left"),
        receiver_stats,
        join_keys,
    ).withColumns(
        {
            "receiver_risk": F.log(failure_rate / (1 - failure_rate))
            - math.log(base_rate / (1 - base_rate)),
            "relative_price": F.greatest(
                F.least(relative_price, F.lit(_PRICE_BOUND)), F.lit(-_PRICE_BOUND)
            ),
        }
    )


def _smoothed_mean(
    total: Column, count: Column, prior: float, prior_rows: int
) -> Column:
    return (F.zeroifnull(total) + prior * prior_rows) / (
        F.zeroifnull(count) + prior_rows
    )
