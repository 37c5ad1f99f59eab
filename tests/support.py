"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earnmark.definitions import with_shared_ctes
from earnmark.schemas import INPUT_TABLES, PRODUCTS, REPS, TRANSACTIONS

# Disable broadcast joins and partition coalescing so joins are salted and scans have many partitions.
# The time zone observes daylight saving time, which must not affect any result.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/New_York",
}

DAY = date(2024, 1, 15)
NOON = datetime(2024, 1, 15, 12)


class StoredStep(NamedTuple):
    columns: list[str]
    plan: str
    files_read: set[str]
    files_written: set[str]


def sale(
    txn_id="T1", rep_id="R1", product_id="P1", amount=100.0, day=DAY, status="closed"
):
    return (txn_id, rep_id, product_id, amount, day, status)


def rep(rep_id="R1", name="Ana", region="SUR", tier="Senior", quota=1000):
    return (rep_id, name, region, tier, quota)


def product(product_id="P1", name="Suite", category="Software", margin_pct=0.2):
    return (product_id, name, category, margin_pct)


def make_change(change_id, op, txn_id="T1", at=NOON, delay=timedelta(0), **sale_kwargs):
    fields = (txn_id, *[None] * 5) if op == "delete" else sale(txn_id, **sale_kwargs)
    return (change_id, op, *fields, at, at + delay)


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_sales_dfs(
    spark, sales, reps=(rep(),), products=(product(),)
) -> list[DataFrame]:
    tables = zip((sales, reps, products), (TRANSACTIONS, REPS, PRODUCTS))
    return [create_df(spark, rows, schema) for rows, schema in tables]


def write_rows(path: Path, rows: Iterable[tuple], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, ()), schema)
    return str(folder)


def create_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def fetch_sql_rows(folder: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query that may reference shared CTEs such as `silver`."""
    return run_sql(folder, with_shared_ctes(query))[1]


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (v is None, float(f"{v:.9g}") if isinstance(v, float) else v) for v in row
    )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: pa.Table, folder: str, query: str, check_all_columns: bool = True
) -> None:
    columns, expected = run_sql(folder, query)
    if check_all_columns:
        assert result.column_names == columns, f"{result.column_names} != {columns}"
    assert_same_rows(zip(*(result[name].to_pylist() for name in columns)), expected)


@contextmanager
def run_ahead(
    request,
    spark: SparkSession,
    folders: Mapping[str, str],
    queries: Mapping[str, Callable],
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit a test module's selected (name, data) cases to a thread pool and yield their futures.

    On inputs this small, query planning dominates, so running serially would leave most cores idle.
    """

    def run_query(name: str, dataset: str) -> pa.Table:
        session = create_session(
            spark, LARGE_SCALE_SETTINGS if dataset == "awkward" else {}
        )
        return queries[name](session, folders[dataset]).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    finally:
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Map every file under `folder` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
