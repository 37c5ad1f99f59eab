"""Data-quality checks, evaluated as Spark aggregates.

Row-level checks share one scan per `CHECKS_PER_SCAN` checks. Each uniqueness check adds a group-by
on its column.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.functions.money import ratio, sum_or_zero
from earnmark.operators.frames import union_all
from earnmark.operators.joins import sparse_lookup
from earnmark.scratch import materialize

# Inclusive upper bounds for the amount and commission of a single sale.
MAX_AMOUNT = Decimal(100_000)
MAX_COMMISSION = Decimal(10_000)
TIERS = ("Junior", "Mid", "Senior")

# Larger suites are split across scans because a single aggregate would be too large to compile.
CHECKS_PER_SCAN = 200


@dataclass(frozen=True, eq=False)
class Check:
    """A data-quality rule for the rows of a table.

    A row is skipped where `skips` is true and unexpected where `fails` is true. A uniqueness
    check cannot be evaluated per row, so it sets `unique_column` instead.
    """

    check_id: int
    name: str
    skips: Column
    fails: Column
    unique_column: str | None = None


def not_null(check_id: int, column: str) -> Check:
    """Require `column` to be non-null."""
    return Check(
        check_id, f"{column} is not null", F.lit(False), F.col(column).isNull()
    )


def between(
    check_id: int, column: str, low: Decimal | None, high: Decimal | None
) -> Check:
    """Require values to be within the inclusive bounds, where None means unbounded. Nulls are skipped."""
    value = F.col(column)
    out_of_range = (value < F.lit(low)) | (value > F.lit(high))
    return Check(
        check_id, f"{column} is between {low} and {high}", value.isNull(), out_of_range
    )


def in_set(check_id: int, column: str, allowed: Sequence[str]) -> Check:
    """Require values to exactly match one of `allowed`. Nulls are skipped."""
    value = F.col(column)
    is_invalid = ~value.isin(list(allowed)) if allowed else value.isNotNull()
    return Check(
        check_id, f"{column} is one of {', '.join(allowed)}", value.isNull(), is_invalid
    )


def greater_than(check_id: int, column: str, other: str) -> Check:
    """Require `column` to exceed `other`. A row is skipped if both are null and fails if only one is."""
    both_null = F.col(column).isNull() & F.col(other).isNull()
    is_greater = F.coalesce(F.col(column) > F.col(other), F.lit(False))
    return Check(
        check_id, f"{column} is above {other}", both_null, ~both_null & ~is_greater
    )


def unique(check_id: int, column: str) -> Check:
    """Require unique values. Every row with a duplicated value fails. Nulls are skipped."""
    return Check(
        check_id, f"{column} is unique", F.col(column).isNull(), F.lit(False), column
    )


def build_silver_checks() -> list[Check]:
    """Return the ten standard checks that Silver must pass before it is used for payouts."""
    return [
        not_null(1, "rep_id"),
        not_null(2, "product_id"),
        not_null(3, "amount"),
        not_null(4, "commission_amt"),
        between(5, "commission_rate", Decimal("0.04"), Decimal("0.08")),
        between(6, "amount", Decimal(0), MAX_AMOUNT),
        in_set(7, "tier", list(TIERS)),
        greater_than(8, "amount", "commission_amt"),
        unique(9, "txn_id"),
        between(10, "commission_amt", Decimal(0), MAX_COMMISSION),
    ]


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once, each with its `count`."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .filter(F.col("count") > 1)
    )


def evaluate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its total, skipped and unexpected row counts and a `success` flag.

    An empty DataFrame passes every check.
    """
    result_exprs = [
        F.struct(
            F.lit(check.check_id).alias("check_id"),
            F.lit(check.name).alias("check_name"),
            F.count("*").alias("element_count"),
            F.count_if(check.skips).alias("missing_count"),
            F.count_if(check.fails).alias("unexpected_count"),
        )
        for check in checks
    ]
    row_level_results = [
        df.agg(
            F.array(*result_exprs[start : start + CHECKS_PER_SCAN]).alias("outcomes")
        ).select(F.inline("outcomes"))
        for start in range(0, len(result_exprs), CHECKS_PER_SCAN)
    ]
    uniqueness_results = [
        find_duplicate_values(df, check.unique_column).select(
            F.lit(check.check_id).alias("check_id"),
            F.lit(check.name).alias("check_name"),
            F.col("count").alias("unexpected_count"),
        )
        for check in checks
        if check.unique_column
    ]
    count_columns = ("element_count", "missing_count", "unexpected_count")
    checked_count = F.col("element_count") - F.col("missing_count")
    return (
        union_all([*row_level_results, *uniqueness_results])
        .groupBy("check_id", "check_name")
        .agg(*(sum_or_zero(name).alias(name) for name in count_columns))
        .withColumn(
            "unexpected_percent", ratio(F.col("unexpected_count") * 100, checked_count)
        )
        .withColumn("success", F.col("unexpected_count") == 0)
    )


def summarize_check_results(results: DataFrame) -> DataFrame:
    """Summarize the output of `evaluate` in one row, where `success` is true only if all checks passed."""
    success = F.col("success")
    failed_ids = F.sort_array(F.collect_list(F.when(~success, F.col("check_id"))))
    return results.agg(
        F.max("element_count").alias("row_count"),
        F.count("*").alias("evaluated"),
        F.count_if(success).alias("successful"),
        F.count_if(~success).alias("unsuccessful"),
        F.array_join(failed_ids.cast("array<string>"), ",").alias("failed_checks"),
        F.bool_and(success).alias("success"),
    )


def with_failed_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add `failed_checks`: the ids of the checks a row fails, such as '6,8', or '' if none.

    Duplicate values are materialized first. There are usually few, and knowing their actual size
    allows them to be joined back without shuffling the input table.
    """
    flagged, failures = df, []
    for check in sorted(checks, key=lambda check: check.check_id):
        fails = check.fails
        if check.unique_column:
            count_column = f"_copies_{len(failures)}"
            duplicates = materialize(find_duplicate_values(df, check.unique_column))
            duplicate_counts = duplicates.withColumnRenamed("count", count_column)
            flagged = sparse_lookup(flagged, duplicate_counts, [check.unique_column])
            fails = F.col(count_column).isNotNull()
        failures.append(F.when(fails, str(check.check_id)))
    return flagged.select(
        *df.columns, F.concat_ws(",", *failures).alias("failed_checks")
    )
