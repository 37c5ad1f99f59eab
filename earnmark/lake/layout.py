"""Directory layout of a lake: bronze, silver, gold, staging, exports and the logs under ops."""

from collections.abc import Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark import files
from earnmark.lake.tables import MonthlyTable, Table
from earnmark.operators.frames import records_to_df
from earnmark.scratch import create_scratch_folder
from earnmark.session import run_concurrently
from earnmark.sources.datasets import SalesSources

EXPORT_OPTIONS = {
    "json": {"ignoreNullFields": "false"},
    # Use RFC 4180 quoting and preserve text exactly, including whitespace.
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class Lake:
    """The tables under one root directory, which defaults to a scratch directory.

    Tables are written in `file_format`, which can be any file-based format the session can write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        file_format: str | None = None,
    ):
        self.spark = spark
        self.file_format = file_format
        self.root = str(root) if root else create_scratch_folder(spark, "lake")
        self.bronze = SalesSources(
            self.table("bronze/transactions"),
            self.table("bronze/sales_reps"),
            self.table("bronze/products"),
        )
        self.refused_lines = self.table("quarantine/refused_lines")
        self.silver = self.table("silver/sales_enriched")
        self.gold = self.table("gold/commissions")

    def table(self, name: str) -> Table:
        """Return the table at the path `name`, relative to the lake root."""
        return Table(
            self.spark,
            self.root,
            name,
            self.file_format,
            compact=name.startswith("silver/"),
        )

    def monthly(self, name: str) -> MonthlyTable:
        """Return a table partitioned by month."""
        return MonthlyTable(
            self.spark,
            self.root,
            name,
            self.file_format,
            compact=name.startswith("silver/"),
        )

    def export(self, name: str, file_format: str) -> Table:
        """Return an export table in 'json' (JSON Lines) or 'csv' format. Sort order is kept across files."""
        options = EXPORT_OPTIONS[file_format]
        return Table(self.spark, self.root, f"exports/{name}", file_format, options)

    def checkpoint(self, stream: str) -> str:
        """Return a stream's checkpoint location, which must stay with the tables the stream writes."""
        return files.join(self.root, "checkpoints", stream)

    def log(
        self, name: str, records: Iterable[Mapping[str, Any]], schema: str
    ) -> Table:
        """Append a few records with the current timestamp to the table `name`, and return the table."""
        entries = records_to_df(self.spark, records, schema)
        table = self.table(name)
        table.append(entries.withColumn("logged_at", F.current_timestamp()).coalesce(1))
        return table


def replace_tables(*writes: tuple[Table, DataFrame]) -> dict[str, int]:
    """Overwrite several tables concurrently and return the number of rows written, by table name."""
    tables = [table for table, _ in writes]
    row_counts = run_concurrently(
        tables[0].spark, *(partial(table.replace, df) for table, df in writes)
    )
    return {table.name: count for table, count in zip(tables, row_counts)}
