"""Helpers for materializing steps of long jobs and joining per-document results back to documents."""

from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.operators.joins import lookup
from earnmark.scratch import materialize, materialize_with_metrics
from earnmark.session import session_settings

TEXT_KEY = "_text_key"


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files when each query ends instead of waiting for garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize_step(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def materialize_step_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute table-level aggregates in the same pass."""
    with shuffle_cleanup(df.sparkSession):
        return materialize_with_metrics(df, **metrics)


def text_key(*columns: str) -> Column:
    """Hash `text` and `columns` into a key that distinguishes rows with the same `doc_id`."""
    return F.xxhash64("text", *columns).alias(TEXT_KEY)


def join_results_to_docs(
    docs: DataFrame, results: DataFrame, *key_columns: str, how: str = "left"
) -> DataFrame:
    """Join results that are unique by `doc_id` and `text_key(*key_columns)` to their documents.

    The join is null-safe and supports duplicate ids. Result columns replace any columns of `docs`
    with the same name.
    """
    join_key = unique_column_name(docs, TEXT_KEY)
    result_columns = [
        name for name in results.columns if name not in ("doc_id", TEXT_KEY)
    ]
    keyed_docs = docs.withColumn(join_key, text_key(*key_columns)).drop(*result_columns)
    keyed_results = results.withColumnRenamed(TEXT_KEY, join_key)
    return lookup(
        keyed_docs, keyed_results, ["doc_id", join_key], how, nulls_match=True
    ).drop(join_key)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def compute_num_groups(df: DataFrame, total_size: int, group_size: int) -> int:
    """Return the number of hash groups needed for about `group_size` each, with at least one per core."""
    return max(
        -(-total_size // group_size), df.sparkSession.sparkContext.defaultParallelism
    )
