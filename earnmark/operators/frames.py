"""Helpers for creating and combining small DataFrames, such as check results and settings."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def records_to_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a small number of records. Missing fields are null.

    Converting through Arrow produces a local relation, which can be read without a Python worker.
    """
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
