"""Reproducible stratified sampling of deals for manual audit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import as_doubles
from earnmark.functions.periods import month_of
from earnmark.operators.enrich import filter_closed_sales
from earnmark.sources.datasets import read_input


def sample_deals(transactions: DataFrame, per_month: int, seed: int) -> DataFrame:
    """Uniformly sample up to `per_month` closed deals from each month.

    Deals are ranked by a seeded hash of month and id, so row order and duplicate rows do not affect
    which are selected. Each task emits only its `per_month` lowest hashes for a month. `weight` is
    the number of deals that a sampled deal represents. Only ids are shuffled, and the sampled ids,
    at most `per_month` for each calendar month, are broadcast to look up their amounts.
    """
    sales = (
        filter_closed_sales(transactions)
        .dropna(subset=["txn_id", "date"])
        .withColumn("month", month_of("date"))
    )
    deal_keys = sales.select("month", "txn_id").distinct()
    hash_window = Window.partitionBy("month").orderBy(
        F.xxhash64(F.lit(seed), "month", "txn_id"), "txn_id"
    )
    sampled_keys = deal_keys.withColumn(
        "place", F.row_number().over(hash_window)
    ).filter(F.col("place") <= per_month)
    monthly_counts = deal_keys.groupBy("month").agg(F.count("*").alias("month_deals"))
    weight = F.col("month_deals") / F.least("month_deals", F.lit(per_month))
    amounts = (
        sales.join(F.broadcast(sampled_keys), deal_keys.columns, "left_semi")
        .groupBy(deal_keys.columns)
        .agg(F.sum("amount").alias("amount"))
    )
    return amounts.join(monthly_counts, "month").withColumn("weight", weight)


def audit_sample(
    spark: SparkSession, data_dir: str, per_month: int = 50, seed: int = 1
) -> DataFrame:
    """Return a reproducible sample of closed deals per month, with weights for extrapolation."""
    return as_doubles(
        sample_deals(read_input(spark, data_dir, "sales_transactions"), per_month, seed)
    )
