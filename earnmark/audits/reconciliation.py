"""Reconciliation checks for report totals and the CSV export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import SALES_TOTAL, as_doubles, or_zero, sum_or_zero
from earnmark.operators.changes import DEAL_COLUMNS
from earnmark.operators.enrich import (
    filter_closed_sales,
    enrich_sales,
    with_decimal_amount,
)
from earnmark.operators.frames import union_all
from earnmark.operators.totals import compute_gold_totals, aggregate_silver
from earnmark.scratch import materialize
from earnmark.sources.csv_export import parse_lines
from earnmark.sources.datasets import read_inputs, read_sales_tables


def _aggregate_report_totals(totals: DataFrame, **report_weights: Column) -> DataFrame:
    """Aggregate `totals` into one row per report, multiplying each input row by that report's weight."""
    report_structs = [
        F.struct(
            F.lit(report).alias("report"),
            sum_or_zero(F.col("total_sales") * weight)
            .cast(SALES_TOTAL)
            .alias("total_sales"),
            sum_or_zero(F.col("num_transactions") * weight).alias("num_transactions"),
        )
        for report, weight in report_weights.items()
    ]
    return totals.agg(F.array(*report_structs).alias("figures")).select(
        F.inline("figures")
    )


def reconcile_totals(
    transactions: DataFrame, silver: DataFrame, gold: DataFrame, reps: DataFrame
) -> DataFrame:
    """Return each report's totals and their difference from the closed source transactions.

    Duplicate dimension keys inflate Silver and Gold. The regional table excludes reps without a
    region. The cross-source query drops unknown reps and fans out duplicate ones a second time.
    With complete, unique dimension data every gap is 0.
    """
    unit_weight = F.lit(1)
    source_totals = filter_closed_sales(transactions).agg(
        F.sum("amount").alias("total_sales"),
        F.count("txn_id").alias("num_transactions"),
    )
    rep_totals = aggregate_silver(silver, ["rep_id"]).join(
        reps.groupBy("rep_id").count(), "rep_id", "left"
    )
    report_totals = materialize(
        union_all(
            [
                _aggregate_report_totals(source_totals, source=unit_weight),
                _aggregate_report_totals(
                    rep_totals, silver=unit_weight, cross_source=or_zero("count")
                ),
                _aggregate_report_totals(
                    gold,
                    gold=unit_weight,
                    by_region=F.col("region").isNotNull().cast("int"),
                ),
            ]
        )
    )

    def diff(metric: str) -> Column:
        return (
            F.col(metric)
            - report_totals.filter(F.col("report") == "source").select(metric).scalar()
        )

    return report_totals.withColumns(
        {"sales_gap": diff("total_sales"), "count_gap": diff("num_transactions")}
    )


def reconcile_export(
    exported: DataFrame, loaded: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Return the transaction ids whose rows in the date range differ between the export and the table.

    `difference` is 'only_export', 'only_table', 'copies' (same rows, different duplicate counts)
    or 'changed'. The inputs are unioned and aggregated rather than joined, so duplicate ids
    cannot cause join fan-out.
    """
    combined = union_all(
        df.select(*DEAL_COLUMNS, F.lit(is_export).alias("exported"))
        for df, is_export in ((exported, True), (loaded, False))
    )
    row_counts = (
        combined.filter(
            F.col("txn_id").isNotNull() & F.col("date").between(first_day, last_day)
        )
        .groupBy(*DEAL_COLUMNS)
        .agg(
            F.count_if("exported").alias("sent"),
            F.count_if(~F.col("exported")).alias("held"),
        )
    )
    export_count = F.col("sent")
    table_count = F.col("held")
    difference = (
        F.when(F.bool_and(export_count == table_count), F.lit(None))
        .when(F.sum(table_count) == 0, "only_export")
        .when(F.sum(export_count) == 0, "only_table")
        .when(F.bool_and((export_count > 0) & (table_count > 0)), "copies")
        .otherwise("changed")
    )
    return (
        with_decimal_amount(row_counts)
        .groupBy("txn_id")
        .agg(
            difference.alias("difference"),
            F.sum(export_count).alias("export_rows"),
            F.sum(table_count).alias("table_rows"),
            sum_or_zero(F.col("amount") * (export_count - table_count)).alias(
                "amount_gap"
            ),
        )
        .filter(F.col("difference").isNotNull())
    )


def report_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source sales with Silver, Gold, the regional table and the cross-source query."""
    transactions, reps, products = read_sales_tables(spark, data_dir)
    silver = enrich_sales(transactions, reps, products)
    gold = compute_gold_totals(transactions, reps, products)
    return as_doubles(reconcile_totals(transactions, silver, gold, reps))


def export_reconciliation(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-10-01",
    last_day: str = "2024-12-31",
) -> DataFrame:
    """List every transaction that differs between the CSV export and the loaded table."""
    lines, loaded = read_inputs(spark, data_dir, "txn_csv_lines", "sales_transactions")
    return as_doubles(
        reconcile_export(parse_lines(lines).records, loaded, first_day, last_day)
    )
