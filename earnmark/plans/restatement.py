"""Backfill: overwrite the Silver partitions of re-exported months, leaving all others unchanged."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import as_doubles
from earnmark.functions.periods import month_of
from earnmark.lake.layout import Lake
from earnmark.operators.enrich import CLOSED, enrich_sales, with_ingestion_time
from earnmark.operators.sizing import fits_broadcast, bounded_task_size
from earnmark.operators.totals import aggregate_silver
from earnmark.sources.csv_export import parse_lines
from earnmark.sources.datasets import read_input, read_sales_tables

MONTHLY_SILVER = "silver/sales_by_month"


def _build_monthly_silver(
    transactions: DataFrame, reps: DataFrame, products: DataFrame
) -> DataFrame:
    """Build Silver with a `month` column, partitioned to limit files per month and split skewed months.

    Broadcast joins preserve partitioning, so when they apply, the narrower transactions are shuffled
    instead of Silver. The source partition id breaks ties, so even one skewed day can span several tasks.
    """
    month = month_of("date")
    if fits_broadcast(reps) and fits_broadcast(products):
        sales_df = transactions.filter(F.col("status") == CLOSED).withColumn(
            "origin", F.spark_partition_id()
        )
        repartitioned_df = sales_df.repartitionByRange("date", "origin")
        return with_ingestion_time(
            enrich_sales(repartitioned_df, reps, products)
        ).withColumn("month", month)
    silver_df = with_ingestion_time(enrich_sales(transactions, reps, products))
    return silver_df.withColumn("month", month).hint("rebalance", "month")


def write_monthly_silver(
    transactions: DataFrame, reps: DataFrame, products: DataFrame, lake: Lake
) -> int:
    """Overwrite the entire month-partitioned Silver table."""
    with bounded_task_size(transactions):
        return lake.monthly(MONTHLY_SILVER).replace(
            _build_monthly_silver(transactions, reps, products)
        )


def restate_months(
    transactions: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    lake: Lake,
    months: Collection[date],
) -> int:
    """Rebuild the partitions for `months`, given as month start dates, from their transactions.

    A month with no transactions ends up empty, and transactions from other months are ignored.
    """
    restated_df = transactions.filter(month_of("date").isin(list(months)))
    with bounded_task_size(transactions):
        return lake.monthly(MONTHLY_SILVER).replace_months(
            _build_monthly_silver(restated_df, reps, products), months
        )


def silver_month_restatement(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    months: Collection[str] = ("2024-10", "2024-11", "2024-12"),
) -> DataFrame:
    """Write Silver by month, backfill `months` from the CSV export, and return totals for every month."""
    transactions, reps, products = read_sales_tables(spark, data_dir)
    csv_records_df = parse_lines(read_input(spark, data_dir, "txn_csv_lines")).records
    month_starts = [date.fromisoformat(f"{month}-01") for month in months]
    lake = Lake(spark, lake_dir)
    write_monthly_silver(transactions, reps, products, lake)
    restate_months(csv_records_df, reps, products, lake, month_starts)

    totals_df = aggregate_silver(lake.monthly(MONTHLY_SILVER).read(), ["month"])
    is_restated = F.col("month").isNotNull() & F.col("month").isin(month_starts)
    return as_doubles(
        totals_df.select(
            "month",
            is_restated.alias("restated"),
            F.col("sale_rows").alias("row_count"),
            "total_sales",
            "total_commission",
        )
    )
