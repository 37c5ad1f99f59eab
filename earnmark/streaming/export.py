"""Streaming ingestion of CSV export files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earnmark.functions.money import as_doubles, sum_or_zero
from earnmark.lake.layout import Lake
from earnmark.lake.tables import Batch
from earnmark.operators.enrich import with_decimal_amount
from earnmark.operators.frames import union_all
from earnmark.schemas import EXPORT_RECORDS, REJECTED_EXPORT_LINES
from earnmark.session import run_concurrently
from earnmark.sources.csv_export import CsvExport
from earnmark.streaming.runner import (
    MAX_BATCH_BYTES,
    UNTIL_DRAINED,
    Schedule,
    start_stream,
)

STREAMED_RECORDS_TABLE = "bronze/streamed_transactions"
STREAMED_REJECTS_TABLE = "quarantine/streamed_lines"


def ingest_export_files(
    export: CsvExport, lake: Lake, schedule: Schedule = UNTIL_DRAINED
) -> StreamingQuery:
    """Append each new file's records to Bronze and its rejected lines to quarantine, exactly once.

    Files must appear atomically. They are tracked by path, so the same content under another name
    is loaded again; the file audit detects such duplicates.
    """
    records_table = lake.table(STREAMED_RECORDS_TABLE)
    rejects_table = lake.table(STREAMED_REJECTS_TABLE)
    records_table.create_if_absent(EXPORT_RECORDS)
    rejects_table.create_if_absent(REJECTED_EXPORT_LINES)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        parsed = export.parse(batch_df)
        run_concurrently(
            lake.spark,
            partial(records_table.append, parsed.records, batch),
            partial(rejects_table.append, parsed.refused, batch),
        )

    return start_stream(
        export.watch(MAX_BATCH_BYTES), "export_files", write_batch, lake, schedule
    )


def summarize_files(records: DataFrame, rejected_lines: DataFrame) -> DataFrame:
    """Return the accepted and rejected row counts and the total accepted amount per file."""
    accepted = with_decimal_amount(records).select("file_name", "amount")
    lines = union_all([accepted, rejected_lines.select("file_name", "verdict")])
    return as_doubles(
        lines.groupBy("file_name").agg(
            F.count_if(F.isnull("verdict")).alias("accepted_rows"),
            F.count("verdict").alias("rejected_rows"),
            sum_or_zero("amount").alias("total_amount"),
        )
    )
