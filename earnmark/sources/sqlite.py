"""Parallel reader for SQLite tables, for which Spark has no built-in connector."""

import sqlite3
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earnmark.errors import SchemaMismatchError
from earnmark.schemas import REPS

FETCH_SIZE = 10_000


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


@dataclass(frozen=True)
class SqliteSource:
    """An SQLite rowid table; by default the sales reps table.

    The file must be accessible at `path` on every executor, e.g. on a shared mount. Each of the
    `readers` tasks opens it read-only and streams its own row id range, which needs no full scan.
    """

    spark: SparkSession
    path: str
    table: str = "sales_reps"
    schema: StructType = REPS
    readers: int = 8
    allow_extra: bool = True

    @property
    def location(self) -> str:
        """The database path and table name."""
        return f"{self.path} table {self.table}"

    @property
    def _uri(self) -> str:
        return f"{Path(self.path).absolute().as_uri()}?mode=ro"

    def exists(self) -> bool:
        """Return whether the file is a database that contains the table."""
        try:
            return bool(self._columns())
        except sqlite3.DatabaseError:
            return False

    def read(self) -> DataFrame:
        """Read the declared columns, matched case-insensitively.

        Extra columns are an error unless `allow_extra` is set. SQLite does not enforce column types,
        so a value that cannot be cast losslessly to the declared type fails the read.
        """
        columns = self._columns()
        schema_errors = [
            f"missing column {name}"
            for name in self.schema.names
            if name not in columns
        ]
        if not self.allow_extra:
            schema_errors += [
                f"extra column {name}"
                for name in sorted(columns.difference(self.schema.names))
            ]
        if schema_errors:
            raise SchemaMismatchError(f"{self.location}: {'; '.join(schema_errors)}")
        first_id, id_count = self._row_ids()
        uri = self._uri
        num_partitions = self.readers
        arrow_schema = to_arrow_schema(self.schema)
        select_list = ", ".join(map(_quote_identifier, self.schema.names))
        query = f"SELECT {select_list} FROM {_quote_identifier(self.table)} WHERE _rowid_ BETWEEN ? AND ?"

        def read_partitions(id_batches):
            for partition_id in (
                value for batch in id_batches for value in batch["id"].to_pylist()
            ):
                start, end = (
                    first_id + id_count * boundary // num_partitions
                    for boundary in (partition_id, partition_id + 1)
                )
                with closing(sqlite3.connect(uri, uri=True)) as connection:
                    cursor = connection.execute(query, (start, end - 1))
                    while rows := cursor.fetchmany(FETCH_SIZE):
                        arrays = [pa.array(values) for values in zip(*rows)]
                        yield pa.record_batch(arrays, arrow_schema.names).cast(
                            arrow_schema
                        )

        return self.spark.range(
            num_partitions, numPartitions=num_partitions
        ).mapInArrow(read_partitions, self.schema)

    def _ask(self, query: str, *params: str) -> list[tuple]:
        with closing(sqlite3.connect(self._uri, uri=True)) as connection:
            return connection.execute(query, params).fetchall()

    def _columns(self) -> set[str]:
        query = """SELECT lower(c.name) FROM sqlite_master t, pragma_table_info(t.name) c
            WHERE t.type = 'table' AND t.name = ? COLLATE NOCASE"""
        return {name for (name,) in self._ask(query, self.table)}

    def _row_ids(self) -> tuple[int, int]:
        """Return the minimum row id and the length of the inclusive range up to the maximum."""
        try:
            min_id, max_id = (
                self._ask(
                    f"SELECT {aggregate}(_rowid_) FROM {_quote_identifier(self.table)}"
                )[0][0]
                for aggregate in ("min", "max")
            )
        except sqlite3.OperationalError as error:
            raise SchemaMismatchError(
                f"{self.location}: no row ids to split it by"
            ) from error
        return (0, 0) if min_id is None else (min_id, max_id - min_id + 1)
