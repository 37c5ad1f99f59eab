"""Start streaming queries and replay historical data through them.

Spark may redeliver a batch to its sink after a crash. Every sink here is idempotent: it commits
the query id and batch id together with the rows, so a redelivered batch is skipped. No stream
uses a watermark, so late data is never dropped.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from earnmark import files
from earnmark.errors import EarnmarkError
from earnmark.lake.layout import Lake
from earnmark.lake.tables import Batch
from earnmark.operators.changes import split_by_time
from earnmark.operators.joins import lookup
from earnmark.operators.sizing import bounded_task_size
from earnmark.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
    scratch_scope,
)
from earnmark.session import parquet_options, session_settings

MAX_BATCH_BYTES = 16 << 30

# Defaults applied to a stream unless already set on the session.
STREAM_SETTINGS = {
    # Per-deal or per-rep state outgrows the heap, so it is kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """Trigger and checkpoint recovery settings for a stream.

    `every` is the trigger interval, such as '1 minute'. If unset, the stream processes all
    available data and stops.

    A stream that has lost its checkpoint would reprocess files it has already loaded, so it fails
    instead. Set `accept_new_checkpoint` once the input folder contains only unprocessed files.
    """

    every: str | None = None
    accept_new_checkpoint: bool = False


UNTIL_DRAINED = Schedule()


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return a stream of the Parquet files that arrive in a folder.

    If `max_batch_bytes` is None, each batch reads all pending files.
    """
    limit_options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    return (
        spark.readStream.schema(schema)
        .options(**limit_options, **files.ANY_FILE_AGE)
        .parquet(folder)
    )


def start_stream(
    stream: DataFrame,
    name: str,
    write_batch: Callable[[DataFrame, Batch], object],
    lake: Lake,
    schedule: Schedule,
    stateful: bool = False,
) -> StreamingQuery:
    """Start or resume the stream `name`, passing each batch's new or updated rows to `write_batch`.

    A stateful batch is materialized first, so its state is updated exactly once even if
    `write_batch` reads it several times or not at all.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(_get_writer_id(name, lake, schedule), batch_id)
        with scratch_scope():
            write_batch(materialize(batch_df) if stateful else batch_df, batch)

    trigger = (
        {"processingTime": schedule.every} if schedule.every else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", lake.checkpoint(name))
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    spark = stream.sparkSession
    defaults = {
        key: value
        for key, value in STREAM_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, defaults):
        return writer.start()


def _get_writer_id(name: str, lake: Lake, schedule: Schedule) -> str:
    """Return `<name>/<query id>`, since batch ids restart from 0 for every new query id."""
    query_id = json.loads(
        files.read_text(lake.spark, files.join(lake.checkpoint(name), "metadata"))
    )["id"]
    query_ids_dir = files.join(lake.root, "ops/streams", name)
    if not files.exists(lake.spark, files.join(query_ids_dir, query_id)):
        if (
            files.count_entries(lake.spark, query_ids_dir)
            and not schedule.accept_new_checkpoint
        ):
            raise EarnmarkError(
                f"the stream {name} has a new checkpoint and might load its files twice"
            )
        files.write_text_atomically(
            lake.spark,
            files.join(query_ids_dir, query_id),
            "",
            files.join(lake.root, "ops/streams"),
        )
    return f"{name}/{query_id}"


def start_change_stream(
    changes: DataFrame,
    name: str,
    write_batch: Callable[[DataFrame, Batch], object],
    lake: Lake,
    schedule: Schedule,
) -> StreamingQuery:
    """Start or resume a stream that passes each batch's deduplicated changes to `write_batch`.

    Each change gets `deliveries`, its count in the batch, and `is_new`, which is false if an earlier
    batch contained it. Duplicates are aggregated map-side, so a change redelivered in a loop causes
    no skew. Seen ids are stored in a table whose statistics allow skipping the files outside a
    batch's id range.
    """
    seen_ids_table = lake.table(f"ops/seen_changes/{name}")

    def deduplicate_and_write(batch_df: DataFrame, batch: Batch) -> None:
        if seen_ids_table.holds(batch):
            return
        delivery_counts = batch_df.groupBy(*batch_df.columns).agg(
            F.count("*").alias("deliveries")
        )
        deduplicated, id_range = materialize_with_metrics(
            delivery_counts, first=F.min("change_id"), last=F.max("change_id")
        )
        flagged_changes = deduplicated.withColumn("is_new", F.lit(True))
        if seen_ids_table.exists():
            seen_in_range = seen_ids_table.read().filter(
                F.col("change_id").between(id_range["first"], id_range["last"])
            )
            duplicate_ids = lookup(
                seen_in_range,
                deduplicated.select("change_id"),
                ["change_id"],
                "left_semi",
            )
            joined = deduplicated.join(
                materialize(duplicate_ids).withColumn("is_new", F.lit(False)),
                "change_id",
                "left",
            )
            flagged_changes = joined.fillna({"is_new": True})
        write_batch(flagged_changes, batch)
        seen_ids_table.append(
            flagged_changes.filter("is_new").select("change_id"), batch
        )

    return start_stream(changes, name, deduplicate_and_write, lake, schedule)


@scratch_scope()
def replay(
    history: DataFrame,
    by: str,
    start: Callable[[DataFrame], StreamingQuery],
    deliveries: int = 3,
) -> None:
    """Backfill a streaming job from a stored table, in `deliveries` chunks ordered by column `by`.

    `start` must return a query that stops after processing all available data. It is resumed from
    its checkpoint for each chunk, as it would be by a scheduler.
    """
    spark = history.sparkSession
    input_dir = create_scratch_folder(spark, "inbox")
    for chunk in split_by_time(history, by, deliveries):
        # Many small files let the batch be read on all cores without a shuffle.
        with bounded_task_size(history):
            chunk.write.mode("append").options(**parquet_options(spark)).parquet(
                input_dir
            )
        start(watch_folder(spark, input_dir, history.schema)).awaitTermination()
