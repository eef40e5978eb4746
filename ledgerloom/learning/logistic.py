"""Logistic regression trained with MLlib and scored as a plain column expression."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import Table
from ledgerloom.sources.parquet import create_literal_df
from ledgerloom.sources.scratch import ScratchSpace
from ledgerloom.sources.store import Replace, Store

INTERCEPT = "intercept"


def fit_logistic(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> dict[str, float]:
    """Fit the intercept and feature weights, using only the base rate if a class is missing."""
    with ScratchSpace(training_df.sparkSession) as scratch:
        materialized_df = scratch.table(
            training_df.select(
                *feature_cols, F.col(label_col).cast("double").alias("label")
            )
        )
        total, positives = materialized_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if positives in (0, total):
            odds = (positives + 1) / (total - positives + 1)
            return {INTERCEPT: math.log(odds)} | dict.fromkeys(feature_cols, 0.0)
        vectors = materialized_df.select(
            array_to_vector(F.array(*feature_cols)).alias("features"), "label"
        )
        # L2 regularization of 1/n keeps the weights finite on small or separable data.
        model = LogisticRegression(regParam=1 / total, tol=1e-5).fit(vectors)
    # Round for reproducibility, since the last digits depend on task completion order.
    weights = [
        round(float(weight), 6) for weight in (model.intercept, *model.coefficients)
    ]
    return dict(zip((INTERCEPT, *feature_cols), weights, strict=True))


def probability(weights: Mapping[str, float], feature_cols: Sequence[str]) -> Column:
    margin = sum(
        (F.col(name) * weights[name] for name in feature_cols),
        F.lit(weights[INTERCEPT]),
    )
    return 1 / (1 + F.exp(-margin))


def parameter_table(name: str) -> Table:
    return Table(name, {"parameter": "string", "value": "double"})


def write_parameters(
    spark: SparkSession, table: Table, parameters: Mapping[str, float]
) -> Replace:
    rows = [{"parameter": name, "value": value} for name, value in parameters.items()]
    return Replace(table, create_literal_df(spark, table.columns, rows))


def read_parameters(model_store: Store, table: Table) -> dict[str, float]:
    parameters = dict(model_store.read(table).collect())
    if not parameters:
        raise LookupError(f"No {table.name} has been trained in {model_store.root}.")
    return parameters
