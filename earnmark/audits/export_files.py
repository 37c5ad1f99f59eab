"""Validate and profile CSV export files before ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.text import empty_to_null, parse_iso_date, full_match
from earnmark.operators.joins import lookup
from earnmark.scratch import materialize
from earnmark.sources.csv_export import COLUMNS, is_header, split_lines
from earnmark.sources.datasets import read_input

INTEGER_PATTERN = r"-?[0-9]{1,18}"
NUMBER_PATTERN = r"-?[0-9]+([.][0-9]+)?"


def _fingerprint() -> Column:
    """Fingerprint a file by line count and two sums of 64-bit line hashes, regardless of read order."""
    hashes = (
        F.xxhash64(F.lit(seed), "line_no", "line").cast("decimal(20,0)")
        for seed in (1, 2)
    )
    return F.concat_ws("/", F.count("*"), *map(F.sum, hashes))


def audit_files(lines: DataFrame) -> DataFrame:
    """Validate each file's header, count its data lines and detect duplicate files.

    Among identical files, the one whose name sorts first is treated as the original.
    """
    is_non_empty = F.col("line") != ""
    file_stats = materialize(
        lines.groupBy("file_name").agg(
            F.count_if((F.col("line_no") > 1) & is_non_empty).alias("data_lines"),
            _fingerprint().alias("fingerprint"),
        )
    )
    originals = file_stats.groupBy("fingerprint").agg(
        F.min("file_name").alias("original")
    )
    headers = lines.filter((F.col("line_no") == 1) & is_non_empty).select(
        "file_name", "line"
    )

    expected_columns = F.lit(list(COLUMNS))
    actual_columns = F.coalesce(F.split("line", ","), F.array())
    missing_columns = F.array_except(expected_columns, actual_columns)
    extra_count = F.size(actual_columns) - (len(COLUMNS) - F.size(missing_columns))
    header_status = (
        F.when(F.size(missing_columns) == len(COLUMNS), "no_header")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .when(extra_count > 0, "extra_columns")
        .when(actual_columns != expected_columns, "reordered")
        .otherwise("ok")
    )
    return (
        lookup(file_stats, originals, ["fingerprint"])
        .join(headers, "file_name", "left")
        .select(
            "file_name",
            header_status.alias("verdict"),
            F.array_join(missing_columns, ",").alias("missing_columns"),
            extra_count.alias("extra_columns"),
            "data_lines",
            F.nullif("original", "file_name").alias("copy_of"),
        )
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file with a valid header.

    `misfit_count` is the number of values that do not match the declared type. Lines without
    exactly six fields are skipped here and quarantined by the parser.
    """
    value = F.col("value")
    column_name = F.col("column_name")
    type_checks = {
        "bigint": full_match(value, INTEGER_PATTERN),
        "double": full_match(value, NUMBER_PATTERN),
        "date": parse_iso_date(value).isNotNull(),
    }
    # Keep the header row with null values so that header-only files still appear in the output.
    column_stats = (
        split_lines(lines)
        .filter("has_header")
        .select("file_name", is_header().alias("header"), F.posexplode("fields"))
        .withColumn("value", F.when(~F.col("header"), empty_to_null(F.col("col"))))
        .groupBy("file_name", "pos")
        .agg(
            F.count(value).alias("value_count"),
            *(
                F.count_if(value.isNotNull() & ~check).alias(f"not_{dtype}")
                for dtype, check in type_checks.items()
            ),
        )
        .withColumn("column_name", F.get(F.lit(list(COLUMNS)), "pos"))
    )
    inferred_type = F.coalesce(
        F.when(F.col("value_count") == 0, "empty"),
        *(F.when(F.col(f"not_{dtype}") == 0, dtype) for dtype in type_checks),
        F.lit("string"),
    )
    mismatch_count = (
        F.when(column_name == "amount", F.col("not_double"))
        .when(column_name == "date", F.col("not_date"))
        .otherwise(0)
    )
    return column_stats.select(
        "file_name",
        "column_name",
        "value_count",
        inferred_type.alias("inferred_type"),
        mismatch_count.alias("misfit_count"),
        (mismatch_count > 0).alias("drifted"),
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate export file headers and detect empty or duplicate files."""
    return audit_files(read_input(spark, data_dir, "txn_csv_lines"))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export file's column types and flag drift from the declared schema."""
    return infer_types(read_input(spark, data_dir, "txn_csv_lines"))
