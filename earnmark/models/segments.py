"""Segment reps by sales behaviour to validate their assigned tiers."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.lake.layout import Lake
from earnmark.operators.enrich import CLOSED, PENDING
from earnmark.operators.frames import records_to_df
from earnmark.scratch import materialize_with_metrics
from earnmark.session import run_concurrently
from earnmark.sources.datasets import read_input

log = logging.getLogger(__name__)

SEGMENT_MODEL = "models/rep_segments"
MIN_DEALS = 10
SEEDS = (1, 2, 3)

_MODEL_SCHEMA = (
    "feature string, mean double, deviation double, segment_means array<double>"
)


def build_rep_features(transactions: DataFrame) -> DataFrame:
    """Compute volume, deal size and close rate for reps with at least `MIN_DEALS` positive-amount deals."""
    is_valid = (
        F.col("status").isin(CLOSED, PENDING)
        & (F.col("amount") > 0)
        & F.isnotnull("rep_id")
    )
    return (
        transactions.filter(is_valid)
        .groupBy("rep_id")
        .agg(
            F.count("*").alias("deals"),
            F.avg(F.log("amount")).alias("mean_log_amount"),
            F.avg((F.col("status") == CLOSED).cast("int")).alias("close_rate"),
        )
        .filter(F.col("deals") >= MIN_DEALS)
    )


def _features() -> dict[str, Column]:
    # Round the mean for determinism: its last digits depend on floating-point summation order.
    return {
        "log_deals": F.log("deals"),
        "mean_log_amount": F.round("mean_log_amount", 9),
        "close_rate": F.col("close_rate"),
    }


def _standardize_features(model: list[dict]) -> list[Column]:
    features = _features()
    return [
        (
            (features[row["feature"]] - row["mean"]) / row["deviation"]
            if row["deviation"]
            else F.lit(0.0)
        )
        for row in model
    ]


def _fit_centroids(
    points: DataFrame, segments: int, max_iterations: int
) -> list[list[float]]:
    """Run k-means once per seed and return the lowest-cost model's centroids in ascending order."""
    points = points.persist()
    try:
        estimators = (
            KMeans(k=segments, seed=seed, maxIter=max_iterations, tol=0.005)
            for seed in SEEDS
        )
        models = run_concurrently(
            points.sparkSession,
            *(partial(estimator.fit, points) for estimator in estimators),
        )
        best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    finally:
        points.unpersist()
    if best_model.summary.numIter >= max_iterations:
        log.warning(
            "the segments had not converged after %d iterations", max_iterations
        )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def assign_segments(reps: DataFrame, model: list[dict]) -> DataFrame:
    """Add `segment`, the index of the nearest centroid in the stored model rows."""
    scaled_features = _standardize_features(model)
    distances = [
        sum((value - mean) ** 2 for value, mean in zip(scaled_features, centroid))
        for centroid in zip(*(row["segment_means"] for row in model))
    ]
    distance_array = F.array(*distances)
    return reps.withColumn(
        "segment",
        (F.array_position(distance_array, F.array_min(distance_array)) - 1).cast("int"),
    )


def segment_reps(
    transactions: DataFrame,
    lake: Lake,
    segments: int = 4,
    max_iterations: int = 100,
    tasks: int = 8,
) -> DataFrame:
    """Cluster reps on standardized features, and store the scaling parameters and centroids.

    Segments are numbered in ascending order of volume. Reps are split into `tasks` partitions and
    sorted by id, so initialization is deterministic regardless of input order or Spark cluster
    size. If the fit has not converged after `max_iterations`, log a warning and store it anyway.
    """
    features = _features()
    reps, metrics = materialize_with_metrics(
        build_rep_features(transactions),
        **{f"mean_{name}": F.avg(value) for name, value in features.items()},
        **{
            f"deviation_{name}": F.round(F.stddev_pop(value), 12)
            for name, value in features.items()
        },
    )
    model = [
        {
            "feature": name,
            "mean": metrics[f"mean_{name}"],
            "deviation": metrics[f"deviation_{name}"],
        }
        for name in features
    ]
    points = (
        reps.repartition(tasks, "rep_id")
        .sortWithinPartitions("rep_id")
        .select(
            array_to_vector(F.array(*_standardize_features(model))).alias("features")
        )
    )
    has_variance = any(row["deviation"] for row in model)
    centroids = (
        _fit_centroids(points, segments, max_iterations)
        if has_variance
        else [[0.0] * len(model)]
    )
    for index, row in enumerate(model):
        row["segment_means"] = [centroid[index] for centroid in centroids]
    lake.table(SEGMENT_MODEL).replace(records_to_df(lake.spark, model, _MODEL_SCHEMA))
    return assign_segments(reps, model)


def rep_segments(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    segments: int = 4,
    max_iterations: int = 100,
    tasks: int = 8,
) -> DataFrame:
    """Segment reps by volume, deal size and close rate."""
    transactions = read_input(spark, data_dir, "sales_transactions")
    return segment_reps(
        transactions, Lake(spark, lake_dir), segments, max_iterations, tasks
    )
