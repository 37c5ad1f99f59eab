"""Data quality: validate Silver, quarantine invalid rows, and publish only validated data."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.errors import QualityCheckError
from earnmark.functions.money import as_doubles, sum_or_zero
from earnmark.functions.periods import month_of
from earnmark.lake.layout import Lake, replace_tables
from earnmark.lake.tables import Table
from earnmark.operators.checks import (
    Check,
    evaluate,
    build_silver_checks,
    summarize_check_results,
    with_failed_checks,
)
from earnmark.operators.enrich import enrich_sales
from earnmark.operators.frames import records_to_df
from earnmark.operators.totals import GOLD_KEYS, aggregate_silver
from earnmark.plans.rules import compile_suite
from earnmark.plans.transform import build_lake_with_silver, write_gold
from earnmark.scratch import materialize, scratch_scope
from earnmark.sources.datasets import read_sales_tables

log = logging.getLogger(__name__)

CHECK_RESULTS = "ops/check_results"
VERDICT_LOG = "ops/verdicts"
MONTH_VERDICTS = "ops/month_verdicts"
CLEAN_SILVER = "silver/sales_clean"
QUARANTINED_SALES = "quarantine/sales"
MONTHLY_GOLD = "gold/monthly_commissions"

_SUITE_RESULT_SCHEMA = """table_name string, table_version int, row_count bigint, evaluated int,
    successful int, unsuccessful int, failed_checks array<string>, success boolean"""
_ATTEMPT_SCHEMA = """attempt int, candidate_rows bigint, successful int, unsuccessful int,
    published boolean, gold_rows bigint, gold_sales double"""


@dataclass(frozen=True)
class SuiteResult:
    """The result of running a check suite on one version of a table."""

    table_name: str
    table_version: int
    row_count: int
    evaluated: int
    successful: int
    unsuccessful: int
    failed_checks: list[str]
    success: bool


def check_table(
    table: Table, lake: Lake, checks: Sequence[Check] | None = None
) -> SuiteResult:
    """Run a check suite on a stored table, defaulting to the standard Silver checks.

    Per-check results overwrite the results table, and the suite result is appended to `VERDICT_LOG`.
    """
    df, version = table.read(), table.version()
    results_table = lake.table(CHECK_RESULTS)
    results_table.replace(evaluate(df, checks or build_silver_checks()))
    results = sorted(results_table.read().collect())
    failed_checks = [
        f"{row.check_id}: {row.check_name}" for row in results if not row.success
    ]
    suite_result = SuiteResult(
        table_name=table.name,
        table_version=version,
        row_count=results[0].element_count,
        evaluated=len(results),
        successful=len(results) - len(failed_checks),
        unsuccessful=len(failed_checks),
        failed_checks=failed_checks,
        success=not failed_checks,
    )
    lake.log(VERDICT_LOG, [asdict(suite_result)], _SUITE_RESULT_SCHEMA)
    log.info("checked: %s", suite_result)
    return suite_result


def validate_silver(
    lake: Lake, stop_on_failed_checks: bool, rules: DataFrame | None = None
) -> DataFrame:
    """Validate Silver against `rules` or the standard checks and return the version that was checked.

    Failed checks raise `QualityCheckError` if `stop_on_failed_checks` is set, and log a warning otherwise.
    """
    suite_result = check_table(
        lake.silver, lake, compile_suite(rules, lake.silver.read().schema)
    )
    if not suite_result.success:
        message = f"Silver failed these checks: {'; '.join(suite_result.failed_checks)}"
        if stop_on_failed_checks:
            raise QualityCheckError(message)
        log.warning(message)
    return lake.silver.read(suite_result.table_version)


def publish_if_sound(
    candidate: Table, lake: Lake, checks: Sequence[Check] | None = None
) -> SuiteResult:
    """Overwrite Gold from a staged Silver candidate, but only if it passes every check."""
    suite_result = check_table(candidate, lake, checks)
    if suite_result.success:
        write_gold(candidate.read(suite_result.table_version), lake)
    return suite_result


@scratch_scope()
def quarantine_silver(
    lake: Lake, checks: Sequence[Check] | None = None
) -> dict[str, int]:
    """Split Silver into a clean table and a quarantine table that lists each row's failed checks."""
    flagged_df = with_failed_checks(lake.silver.read(), checks or build_silver_checks())
    is_valid = F.col("failed_checks") == ""
    return replace_tables(
        (lake.table(CLEAN_SILVER), flagged_df.filter(is_valid).drop("failed_checks")),
        (lake.table(QUARANTINED_SALES), flagged_df.filter(~is_valid)),
    )


def publish_validated_gold(lake: Lake) -> DataFrame:
    """Publish Gold from the clean Silver rows, then from the full table if it also passes validation.

    This lets reps be paid for valid sales while quarantined rows are investigated. Returns one row
    per attempt, with Gold's row count and total sales after that attempt.
    """
    quarantine_silver(lake)
    attempts = []
    for attempt, candidate in enumerate(
        (lake.table(CLEAN_SILVER), lake.silver), start=1
    ):
        suite_result = publish_if_sound(candidate, lake)
        gold_rows, gold_sales = 0, 0
        if lake.gold.exists():
            gold_stats_df = lake.gold.read().agg(
                F.count("*"), sum_or_zero("total_sales")
            )
            gold_rows, gold_sales = gold_stats_df.first()
        attempts.append(
            {
                "attempt": attempt,
                "candidate_rows": suite_result.row_count,
                "successful": suite_result.successful,
                "unsuccessful": suite_result.unsuccessful,
                "published": suite_result.success,
                "gold_rows": gold_rows,
                "gold_sales": float(gold_sales),
            }
        )
    attempts_table = lake.table("ops/publish_attempts")
    attempts_table.replace(records_to_df(lake.spark, attempts, _ATTEMPT_SCHEMA))
    return attempts_table.read()


@scratch_scope()
def publish_sound_months(
    lake: Lake, checks: Sequence[Check] | None = None
) -> DataFrame:
    """Apply the quality gate to each month of Silver and return the per-month results.

    Per-rep totals for passing months overwrite those partitions of the monthly Gold table. A failing
    month keeps its previously published data, and sales with a null date are never published.
    Uniqueness is checked across all months.
    """
    checks = checks or build_silver_checks()
    flagged_df = with_failed_checks(lake.silver.read(), checks).withColumn(
        "month", month_of("date")
    )
    totals_df = materialize(
        aggregate_silver(flagged_df, ["month", "failed_checks", *GOLD_KEYS])
    )

    failed_ids = F.split("failed_checks", ",")
    failure_flags = [
        F.max(F.array_contains(failed_ids, str(check.check_id))) for check in checks
    ]
    failing_rows = F.when(F.col("failed_checks") != "", F.col("sale_rows"))
    results_table = lake.table(MONTH_VERDICTS)
    results_table.replace(
        totals_df.groupBy("month")
        .agg(
            F.sum("sale_rows").alias("row_count"),
            sum_or_zero(failing_rows).alias("failing_rows"),
            sum(flag.cast("int") for flag in failure_flags).alias("failed_checks"),
        )
        .withColumn(
            "published", (F.col("failing_rows") == 0) & F.col("month").isNotNull()
        )
    )
    valid_months = [
        row.month
        for row in results_table.read().filter("published").select("month").collect()
    ]
    monthly_totals_df = totals_df.drop("failed_checks").hint("rebalance", "month")
    lake.monthly(MONTHLY_GOLD).replace_months(monthly_totals_df, valid_months)
    return results_table.read()


def silver_quality_suite(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write Silver, run the ten standard checks on it and return the result of each."""
    lake = build_lake_with_silver(spark, data_dir, lake_dir)
    check_table(lake.silver, lake)
    return lake.table(CHECK_RESULTS).read()


def quality_suite_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the quality gate on the sources and return a one-row summary. Nothing is written."""
    silver_df = enrich_sales(*read_sales_tables(spark, data_dir))
    return summarize_check_results(evaluate(silver_df, build_silver_checks()))


def quality_gate_publish(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Try to publish the clean rows, then all of Silver; return Gold statistics after each attempt."""
    return publish_validated_gold(build_lake_with_silver(spark, data_dir, lake_dir))


def silver_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid Silver rows and return them with all of their failed checks."""
    lake = build_lake_with_silver(spark, data_dir, lake_dir)
    quarantine_silver(lake)
    output_columns = (
        "txn_id",
        "rep_id",
        "product_id",
        "date",
        "tier",
        "amount",
        "commission_amt",
    )
    return as_doubles(
        lake.table(QUARANTINED_SALES).read().select(*output_columns, "failed_checks")
    )


def monthly_quality_gate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish only the months of Silver that pass all checks."""
    return publish_sound_months(build_lake_with_silver(spark, data_dir, lake_dir))
