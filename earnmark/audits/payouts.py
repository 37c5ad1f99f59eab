"""Reconcile actual payroll payouts against the monthly statements."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.analytics.statements import build_statements
from earnmark.functions.money import SALES_TOTAL, as_doubles, exact_amount, sum_or_zero
from earnmark.functions.periods import month_of
from earnmark.lake.layout import Lake
from earnmark.operators.frames import union_all
from earnmark.sources.datasets import read_input, read_sales_tables

RECONCILED_PAYOUTS = "payroll/reconciliation"
PAYOUT_EXCEPTIONS = "payroll/exceptions"


def deduplicate_payouts(payouts: DataFrame) -> DataFrame:
    """Return distinct payouts: `payout_id`, `rep_id`, `month` (its first day) and `paid_amount` (decimal)."""
    month = month_of("month").alias("month")
    amount = exact_amount("paid_amount").alias("paid_amount")
    return payouts.select("payout_id", "rep_id", month, amount).distinct()


def reconcile_payouts(
    statements: DataFrame, payouts: DataFrame, tolerance: Decimal = Decimal(1)
) -> DataFrame:
    """Compare `payable` with `paid` and assign a `finding` for each rep and month in either input.

    Payroll pays whole currency units, so an absolute `difference` below `tolerance` is 'matched'.
    Other rows are 'no_statement', 'overpaid', 'unpaid' or 'underpaid', in that order of precedence.
    Both inputs are unioned and aggregated once, which handles skew from reps with many payouts.
    """
    difference = F.col("difference")
    finding = (
        F.when(F.abs(difference) < tolerance, "matched")
        .when(F.col("statements") == 0, "no_statement")
        .when(difference > 0, "overpaid")
        .when(F.col("payments") == 0, "unpaid")
        .otherwise("underpaid")
    )
    return (
        union_all(
            [
                statements.select("rep_id", "month", "payable"),
                deduplicate_payouts(payouts),
            ]
        )
        .groupBy("rep_id", "month")
        .agg(
            F.count("payable").alias("statements"),
            sum_or_zero("payable").cast(SALES_TOTAL).alias("payable"),
            F.count("payout_id").alias("payments"),
            sum_or_zero("paid_amount").cast(SALES_TOTAL).alias("paid"),
        )
        .withColumn("difference", F.col("paid") - F.col("payable"))
        .withColumn("finding", finding)
        .drop("statements")
    )


def payout_reconciliation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Reconcile the monthly statements with the payroll ledger and write mismatches to an exceptions table."""
    statements = build_statements(*read_sales_tables(spark, data_dir))
    lake = Lake(spark, lake_dir)
    reconciled_table = lake.table(RECONCILED_PAYOUTS)
    reconciled_table.replace(
        reconcile_payouts(statements, read_input(spark, data_dir, "payouts"))
    )
    lake.table(PAYOUT_EXCEPTIONS).replace(
        reconciled_table.read().filter(F.col("finding") != "matched")
    )
    return as_doubles(reconciled_table.read())
