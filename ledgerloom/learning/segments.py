"""Behavioral wallet segmentation using k-means on standardized features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import sanitize_amount, wide_sum
from ledgerloom.operators.staging import is_sender
from ledgerloom.schemas import Table
from ledgerloom.sources.parquet import create_literal_df
from ledgerloom.sources.store import Replace, Store

SEGMENTS = 5
FEATURES = ("log_count", "log_volume", "sent_share", "failure_share")
# One row per segment and feature. Centroids are in standardized units: (value - mean) * scale.
SEGMENT_CENTROIDS = Table(
    "segment_centres",
    {"segment": "int", "feature": "string"}
    | dict.fromkeys(("mean", "scale", "centre"), "double"),
)


def build_wallet_features(staged: DataFrame) -> DataFrame:
    """Compute each wallet's log transaction count, log volume, sent share and failure share."""
    row_count = F.count("*")
    return (
        staged.filter(F.col("wallet_address").isNotNull())
        .groupBy("wallet_address")
        .agg(
            F.log1p(row_count).alias("log_count"),
            F.log1p(wide_sum(sanitize_amount(F.col("value_eth"))).as_double()).alias(
                "log_volume"
            ),
            (F.count_if(is_sender()) / row_count).alias("sent_share"),
            (F.count_if("is_error") / row_count).alias("failure_share"),
        )
    )


def train_segments(
    features: DataFrame, model_store: Store, num_segments: int = SEGMENTS
) -> None:
    """Fit and save the scaling parameters and centroids for `build_wallet_features` output.

    Segments are numbered from least to most active. Constant features are scaled to 0.
    """
    wallet_count, *feature_stats = features.agg(
        F.count("*"), *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaling = [
        {"feature": name, "mean": mean or 0.0, "scale": 1 / stddev if stddev else 0.0}
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
    ]
    centroids = [[0.0] * len(FEATURES)]
    if wallet_count:
        vectors = features.select(
            array_to_vector(F.array(*map(_scale_feature, scaling))).alias("features")
        )
        model = KMeans(k=num_segments, seed=0, maxIter=100, tol=0.01).fit(vectors)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    rows = [
        {"segment": segment, "centre": coordinate, **axis}
        for segment, centroid in enumerate(centroids)
        for axis, coordinate in zip(scaling, centroid, strict=True)
    ]
    centroids_df = create_literal_df(model_store.spark, SEGMENT_CENTROIDS.columns, rows)
    model_store.commit(Replace(SEGMENT_CENTROIDS, centroids_df))


def assign_segments(features: DataFrame, model_store: Store) -> DataFrame:
    """Add a `segment` column assigning each wallet to its nearest saved centroid."""
    distances = {}
    for axis in model_store.read(SEGMENT_CENTROIDS).collect():
        squared_diff = (_scale_feature(axis) - axis.centre) ** 2
        distances[axis.segment] = distances.get(axis.segment, 0) + squared_diff
    if not distances:
        raise LookupError(f"No segments have been trained in {model_store.root}.")
    candidates = [
        F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))
        for segment, distance in distances.items()
    ]
    return features.withColumn("segment", F.array_min(F.array(*candidates))["segment"])


def _scale_feature(axis) -> Column:
    return (F.col(axis["feature"]) - axis["mean"]) * axis["scale"]
