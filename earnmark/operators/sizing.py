"""DataFrame size estimates for broadcast and partitioning decisions."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from earnmark.session import session_settings

ROW_GROUP_BYTES = 128 << 20
MIN_TASK_BYTES = 512 << 10
MAX_TASKS_PER_ROW_GROUP = 8

# Default limit on the uncompressed size of a broadcast; override it with BROADCAST_SETTING.
MAX_BROADCAST_BYTES = 512 << 20
BROADCAST_SETTING = "spark.earnmark.maxBroadcastBytes"
# A DataFrame this small fits the default limit even at a 2000x compression ratio.
TINY_BYTES = 256 << 10
VALUE_OVERHEAD_BYTES = 24

# Compressed input size per sort or aggregation task; the data expands 10x or more in memory.
TASK_BYTES = 16 << 20
TASK_SETTING = "spark.earnmark.taskBytes"
# Approximate ratio of shuffle size to columnar file size.
SHUFFLE_GROWTH = 2
MAX_SHUFFLE_TASKS = 1 << 15


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and overestimates joins and aggregates."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_estimated_small(frame: DataFrame) -> bool:
    """Whether the frame's estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = frame.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(frame) <= sql_conf.autoBroadcastJoinThreshold()


def fits_in_memory(frame: DataFrame) -> bool:
    """Return whether a DataFrame estimated to be small fits the broadcast limit when uncompressed.

    Sums the value sizes because the optimizer's estimate is based on compressed files, where
    duplicate rows and long, repetitive strings take almost no space.
    """
    if estimated_bytes(frame) <= TINY_BYTES:
        return True
    string_columns = [
        F.col(field.name).cast("string")
        for field in frame.schema
        if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = F.octet_length(
        F.concat_ws("", *string_columns)
    ) + VALUE_OVERHEAD_BYTES * len(frame.columns)
    return (frame.agg(F.sum(row_bytes)).first()[0] or 0) <= _get_broadcast_limit(frame)


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the DataFrame is within the broadcast limit."""
    broadcast_disabled = frame.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        not broadcast_disabled
        and estimated_bytes(frame) <= _get_broadcast_limit(frame)
        and fits_in_memory(frame)
    )


def _get_broadcast_limit(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_BYTES)))


def _get_source_bytes(frame: DataFrame) -> int:
    """Sum the known source table sizes. Unlike the plan estimate, this is not inflated by joins."""
    default_size = (
        frame.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < default_size)


def bounded_task_size(*inputs: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps partition size, so the task count scales with input size.

    Session settings that already produce smaller partitions are preserved.
    """
    spark = inputs[0].sparkSession
    task_bytes = int(spark.conf.get(TASK_SETTING, str(TASK_BYTES)))
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        key: min(task_bytes, parse_bytes(spark.conf.get(key, str(task_bytes))))
        for key in (
            "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        )
    }
    min_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    settings[min_size_key] = min(task_bytes, parse_bytes(spark.conf.get(min_size_key)))
    shuffle_bytes = SHUFFLE_GROWTH * sum(map(_get_source_bytes, inputs))
    initial_num_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    configured_partitions = int(
        spark.conf.get(initial_num_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    settings[initial_num_key] = max(
        configured_partitions, min(MAX_SHUFFLE_TASKS, shuffle_bytes // task_bytes)
    )
    return session_settings(spark, {key: str(value) for key, value in settings.items()})


def repartition_for_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition a table that has too few row groups to use the available cores.

    A Parquet row group is read by a single task, which would also do all of its per-row processing.
    A table with at least half as many row groups as cores is returned unchanged, so large inputs
    are never shuffled here. Streaming micro-batches are also returned unchanged, because they do
    not expose their input files and may have any number of row groups.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(frame)
    if size_bytes >= num_cores * ROW_GROUP_BYTES or not frame.inputFiles():
        return frame
    num_row_groups = max(len(frame.inputFiles()), size_bytes // ROW_GROUP_BYTES)
    num_partitions = min(
        num_cores,
        num_row_groups * MAX_TASKS_PER_ROW_GROUP,
        size_bytes // MIN_TASK_BYTES,
    )
    return (
        frame.repartition(num_partitions)
        if num_partitions > 2 * num_row_groups
        else frame
    )
