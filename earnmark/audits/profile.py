"""Column profiling. Each table is scanned once, regardless of how many columns are profiled."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from earnmark.functions.money import or_zero, sum_or_zero
from earnmark.functions.text import normalize_text
from earnmark.operators.frames import records_to_df, union_all
from earnmark.operators.sizing import bounded_task_size
from earnmark.schemas import NUMBER, TEXT
from earnmark.sources.datasets import read_inputs


def _as_text(field: StructField) -> Column:
    value = F.col(field.name)
    # Adding zero normalizes -0.0 to 0.0.
    return (value + 0.0 if field.dataType == NUMBER else value).cast("string")


def _unpivot_tables(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Return a column name lookup keyed by `column_no` and the unpivoted (`column_no`, `value`) rows."""
    columns, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        values = F.posexplode(F.array(*map(_as_text, df.schema))).alias(
            "position", "value"
        )
        column_no = (F.col("position") + len(columns)).alias("column_no")
        unpivoted_dfs.append(df.select(values).select(column_no, "value"))
        columns += [
            {"table_name": table_name, "column_name": name} for name in df.columns
        ]
    column_lookup = records_to_df(
        unpivoted_dfs[0].sparkSession,
        [column | {"column_no": index} for index, column in enumerate(columns)],
        "column_no int, table_name string, column_name string",
    )
    return column_lookup, union_all(unpivoted_dfs)


def _count_rows_where(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("count")))


def _materialize_profile(
    column_stats: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Eagerly compute the per-column statistics, bounding the number of distinct values per task."""
    with bounded_task_size(*tables.values()):
        return column_stats.sparkSession.createDataFrame(
            column_stats.toArrow(), column_stats.schema
        )


def count_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts for every column, including columns of empty tables."""
    column_lookup, unpivoted = _unpivot_tables(tables)
    frequencies = unpivoted.groupBy("column_no", "value").count()
    counts = frequencies.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        _count_rows_where(F.col("value").isNull()).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    return (
        column_lookup.join(_materialize_profile(counts, tables), "column_no", "left")
        .drop("column_no")
        .fillna(0)
    )


def profile_text(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each string column for nulls, blanks, padding, cardinality and its most frequent value.

    `folded_count` is the distinct count after trimming spaces and normalizing ASCII case. The
    further it is below `distinct_count`, the more the column needs cleansing.
    """
    column_lookup, unpivoted = _unpivot_tables(
        {
            name: df.select(
                *(field.name for field in df.schema if field.dataType == TEXT)
            )
            for name, df in tables.items()
        }
    )
    value, trimmed = F.col("value"), F.trim("value")
    # A non-normalized value also emits its normalized form with a count of 0, so one aggregation
    # yields both the raw and the normalized distinct values.
    weights = F.when(value != F.col("spelling"), F.lit([1, 0])).otherwise(F.lit([1]))
    frequencies = (
        unpivoted.withColumn("spelling", normalize_text(value))
        .withColumn("count", F.explode(weights))
        .groupBy(
            "column_no",
            F.when(F.col("count") == 1, value)
            .otherwise(F.col("spelling"))
            .alias("value"),
        )
        .agg(F.sum("count").alias("count"))
    )
    sort_key = F.when(
        value.isNotNull(), F.struct((-F.col("count")).alias("minus_count"), value)
    )
    profile = frequencies.groupBy("column_no").agg(
        _count_rows_where(value.isNull()).alias("null_count"),
        _count_rows_where(trimmed == "").alias("blank_count"),
        _count_rows_where((trimmed != "") & (trimmed != value)).alias("padded_count"),
        F.count_if(value.isNotNull() & (F.col("count") > 0)).alias("distinct_count"),
        F.count_if(value == normalize_text(value)).alias("folded_count"),
        F.max(F.length(value)).alias("max_length"),
        F.min(sort_key).alias("top"),
    )
    count_columns = (
        "null_count",
        "blank_count",
        "padded_count",
        "distinct_count",
        "folded_count",
    )
    return column_lookup.join(
        _materialize_profile(profile, tables), "column_no", "left"
    ).select(
        "table_name",
        "column_name",
        *(or_zero(name).alias(name) for name in count_columns),
        "max_length",
        F.col("top.value").alias("top_value"),
        or_zero(-F.col("top.minus_count")).alias("top_count"),
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of the three source tables to help define data quality rules."""
    table_names = ("sales_transactions", "sales_reps", "products")
    return profile_text(
        dict(zip(table_names, read_inputs(spark, data_dir, *table_names)))
    )
