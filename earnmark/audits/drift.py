"""Detect monthly drift in the distribution of sale amounts relative to a baseline year."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.periods import month_of
from earnmark.operators.enrich import CLOSED
from earnmark.operators.quantiles import quantile_position, compute_order_statistics
from earnmark.sources.datasets import read_input

BINS = 10


def measure_drift(
    transactions: DataFrame, baseline_year: int, threshold: float = 0.1
) -> DataFrame:
    """Compute the population stability index (PSI) for each month after the baseline year.

    Bin edges are the exact deciles of the baseline's closed sale amounts. Add-one smoothing keeps
    the index finite when a bin is empty. Returns no rows if there is no baseline data.
    """
    sales = transactions.filter(
        (F.col("status") == CLOSED) & F.col("amount").isNotNull()
    )
    year_end = date(baseline_year, 12, 31)
    baseline = sales.filter(F.col("date").between(date(baseline_year, 1, 1), year_end))

    deciles = {f"edge_{k}": quantile_position(k, BINS) for k in range(1, BINS)}
    baseline_with_year = baseline.withColumn("year", F.year("date"))
    bin_edges = (
        compute_order_statistics(baseline_with_year, ["year"], "amount", deciles)
        .select(*deciles)
        .first()
    )
    bin_index = sum(
        ((F.col("amount") > edge).cast("int") for edge in bin_edges or ()), F.lit(0)
    )

    def compute_bin_shares(df: DataFrame, *group_columns: Column) -> DataFrame:
        smoothed_shares = [
            (F.count_if(F.col("bin") == k) + 1) / (F.count("*") + BINS)
            for k in range(BINS)
        ]
        grouped = df.withColumn("bin", bin_index).groupBy(*group_columns)
        return grouped.agg(
            F.count("*").alias("sales"), F.array(*smoothed_shares).alias("shares")
        )

    post_baseline_sales = sales.filter(
        (F.col("date") > year_end) & F.lit(bin_edges is not None)
    )
    psi_terms = F.zip_with(
        "shares",
        "usual",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return (
        compute_bin_shares(post_baseline_sales, month_of("date").alias("month"))
        .withColumn("usual", compute_bin_shares(baseline).select("shares").scalar())
        .select(
            "month",
            "sales",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x).alias("psi"),
        )
        .withColumn("drifted", F.col("psi") > threshold)
    )


def amount_drift(
    spark: SparkSession, data_dir: str, baseline_year: int = 2023
) -> DataFrame:
    """Flag months whose sale amount distribution has drifted from the baseline year."""
    return measure_drift(
        read_input(spark, data_dir, "sales_transactions"), baseline_year
    )
