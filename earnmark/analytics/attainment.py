"""Quota attainment analytics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import (
    WHOLE_NUMBER,
    as_doubles,
    or_zero,
    ratio,
    sum_or_zero,
)
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.joins import join_on
from earnmark.operators.quantiles import compute_interpolated_percentiles
from earnmark.operators.totals import compute_gold_totals, sum_sales_per_rep
from earnmark.plans.report import attainment_percent, format_commissions, rounded_mean
from earnmark.scratch import materialize
from earnmark.sources.datasets import read_inputs, read_sales_tables


def get_distinct_quotas(reps: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each rep's distinct positive quotas, so duplicate rep rows do not fan out joins."""
    return (
        reps.filter(F.col("quota") > 0)
        .select("rep_id", *extra_cols, "quota")
        .distinct()
    )


def attainment_by_region(commissions: DataFrame) -> DataFrame:
    """Compute mean and pooled quota attainment per region from the formatted commissions.

    The mean is unweighted; pooled attainment is weighted by quota. Only reps with both a quota and
    a sales amount are included.
    """
    attainment = F.col("quota_attainment")

    def sum_if_rated(value: Column) -> Column:
        return F.sum(F.when(attainment.isNotNull(), value))

    sales = sum_if_rated(F.col("total_sales"))
    quota = sum_if_rated(F.col("quota").cast(WHOLE_NUMBER))
    return (
        commissions.filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.count(attainment).alias("rated_reps"),
            F.count_if(attainment >= 100).alias("reps_at_quota"),
            rounded_mean("quota_attainment", 1).alias("avg_quota_attainment"),
            attainment_percent(sales, quota).alias("pooled_attainment"),
        )
    )


def find_quota_dates(transactions: DataFrame, reps: DataFrame) -> DataFrame:
    """Return the first day that ended at or above quota and the final shortfall, per rep and quota.

    Sales are pre-aggregated by day, so even the largest window partition has one row per date.
    """
    cumulative_window = Window.partitionBy("rep_id").orderBy("date")
    daily_sales = (
        filter_closed_sales(transactions)
        .dropna(subset=["rep_id", "date", "amount"])
        .groupBy("rep_id", "date")
        .agg(F.sum("amount").alias("day_sales"))
        .withColumn("running", F.sum("day_sales").over(cumulative_window))
    )
    reached_on = F.min(F.when(F.col("running") >= F.col("quota"), F.col("date")))
    return (
        get_distinct_quotas(reps)
        .join(daily_sales, "rep_id", "left")
        .groupBy("rep_id", "quota")
        .agg(
            reached_on.alias("reached_on"),
            F.datediff(reached_on, F.min("date")).alias("days_to_quota"),
            sum_or_zero("day_sales").alias("total_sales"),
        )
        .withColumn(
            "shortfall", F.greatest(F.col("quota") - F.col("total_sales"), F.lit(0))
        )
    )


def attainment_by_tier(transactions: DataFrame, reps: DataFrame) -> DataFrame:
    """Compute exact attainment percentiles per tier, including reps with no sales."""
    sales = or_zero("total_sales")
    rep_attainment = materialize(
        get_distinct_quotas(reps, "tier")
        .join(sum_sales_per_rep(transactions), "rep_id", "left")
        .select(
            "tier",
            F.isnull("total_sales").alias("idle"),
            (sales >= F.col("quota")).alias("reached"),
            ratio(sales, "quota").alias("attainment"),
        )
    )
    counts = rep_attainment.groupBy("tier").agg(
        F.count("*").alias("reps"),
        F.count_if("idle").alias("without_sales"),
        F.count_if("reached").alias("at_quota"),
    )
    percentiles = compute_interpolated_percentiles(
        rep_attainment, ["tier"], "attainment", (10, 50, 90)
    )
    return join_on(counts, percentiles, ["tier"], nulls_match=True)


def region_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and pooled quota attainment and the number of reps at quota per region."""
    commissions = format_commissions(
        compute_gold_totals(*read_sales_tables(spark, data_dir))
    )
    return as_doubles(attainment_by_region(commissions))


def quota_reached_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each rep's cumulative sales first reached quota, and any shortfall."""
    tables = read_inputs(spark, data_dir, "sales_transactions", "sales_reps")
    return as_doubles(find_quota_dates(*tables))


def attainment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of quota attainment per tier, to assess how well quotas were set."""
    return attainment_by_tier(
        *read_inputs(spark, data_dir, "sales_transactions", "sales_reps")
    )
