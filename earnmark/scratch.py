"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from earnmark import files
from earnmark.errors import EarnmarkError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar(
    "made_in_scope"
)


def shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Only local mode falls back to a temporary directory, because on a cluster the tasks do not
    share a local filesystem.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise EarnmarkError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="earnmark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is removed when the enclosing scope or the application exits."""
    folder = files.TemporaryFolder(spark, shared_root(spark), f"earnmark-{label}")
    _scoped_temp_folders.get([]).append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created in a block or decorated function when it exits.

    Use this for a streaming micro-batch or any job that writes all its results to lake tables before exiting.
    """
    created_folders: list[files.TemporaryFolder] = []
    token = _scoped_temp_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table also has
    accurate size statistics for join planning and supports column pruning.
    """
    return _store(frame, create_scratch_folder(frame.sparkSession, "step"))


def keeping_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to materialize its small result and delete its large scratch tables on return."""

    @wraps(job)
    def wrapper(frame: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(frame.sparkSession, "result")
        with scratch_scope():
            return _store(job(frame, *args, **kwargs), folder)

    return wrapper


def _store(frame: DataFrame, folder: str) -> DataFrame:
    location = files.join(folder, "rows")
    frame.write.parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect table-level aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_columns)), observation.get
