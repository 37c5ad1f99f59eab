"""Check overall commission dispersion and detect outliers per rep and per sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import as_doubles, ratio
from earnmark.operators.enrich import filter_closed_sales, enrich_sales
from earnmark.operators.joins import lookup
from earnmark.operators.quantiles import quantile_position, compute_order_statistics
from earnmark.operators.spread import compute_moments
from earnmark.operators.totals import GOLD_KEYS, compute_gold_totals, compute_rep_totals
from earnmark.scratch import keeping_only_result, materialize
from earnmark.sources.datasets import read_sales_tables


def check_commission_spread(
    silver: DataFrame, low: float = 0, high: float = 5000
) -> DataFrame:
    """Check that the sample standard deviation of commissions is within bounds, returning one row.

    With fewer than two commissions, the standard deviation is undefined and the check passes.
    """
    commission = F.col("commission_amt").cast("double")
    return silver.agg(
        F.count(commission).alias("value_count"),
        F.count_if(commission.isNull()).alias("missing_count"),
        ratio(F.sum("commission_amt"), F.count(commission)).alias("mean_commission"),
        F.stddev_samp(commission).alias("stdev_commission"),
    ).withColumn(
        "success", F.coalesce(F.col("stdev_commission").between(low, high), F.lit(True))
    )


def flag_outlying_reps(gold: DataFrame, z_threshold: float = 2) -> DataFrame:
    """Add each total commission's `z_score`, setting `is_outlier` if its magnitude exceeds `z_threshold`."""
    totals = materialize(gold.select(*GOLD_KEYS, "total_commission"))
    stats = compute_moments(totals, "total_commission")
    total = F.col("total_commission")
    z_score = F.lit(None).cast("double")
    is_outlier = F.lit(False)
    if stats.varies:
        z_score = (total - stats.mean) / stats.deviation
        is_outlier = total.isNotNull() & ~total.between(*stats.fences(z_threshold))
    return totals.withColumns({"z_score": z_score, "is_outlier": is_outlier})


def clip_outlying_reps(commissions: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Flag outlier reps by iterative sigma clipping, so extreme values cannot mask smaller outliers.

    The remaining reps always fall within a single interval of `total_commission`. Each iteration is
    therefore one aggregation over the same materialized table, and only the intervals are tracked.
    """
    totals = materialize(commissions.select("rep_id", "total_commission").dropna())
    total = F.col("total_commission")
    intervals = []
    stats = compute_moments(totals, "total_commission")
    previous_count = None
    while stats.varies and stats.count != previous_count:
        low, high = stats.fences(z_threshold)
        if intervals:
            low = max(low, intervals[-1][0])
            high = min(high, intervals[-1][1])
        intervals.append((low, high))
        previous_count = stats.count
        stats = compute_moments(
            totals.filter(total.between(low, high)), "total_commission"
        )
    removals = [
        F.when(~total.between(*bounds), iteration)
        for iteration, bounds in enumerate(intervals, start=1)
    ]
    removal_round = F.coalesce(*removals, F.lit(None).cast("int"))
    return totals.withColumns(
        {"removed_in_round": removal_round, "is_outlier": removal_round.isNotNull()}
    )


@keeping_only_result
def find_outlying_sales(silver: DataFrame, reach: int = 3) -> DataFrame:
    """Find sales whose commission is more than `reach` interquartile ranges below Q1 or above Q3.

    Quartiles are computed per category and commission rate. They are exact, even though a single
    skewed group can contain a large share of all sales.
    """
    group_keys = ["category", "commission_rate"]
    commission = F.col("commission_amt")
    commissioned_sales = materialize(
        silver.filter(commission.isNotNull()).select(
            "txn_id", "rep_id", "product_id", *group_keys, commission
        )
    )
    positions = {"q1": quantile_position(1, 4), "q3": quantile_position(3, 4)}
    quartiles = materialize(
        compute_order_statistics(
            commissioned_sales, group_keys, "commission_amt", positions
        )
    )
    scaled_iqr = (F.col("q3") - F.col("q1")) * reach
    bounds = quartiles.withColumns(
        {"low": F.col("q1") - scaled_iqr, "high": F.col("q3") + scaled_iqr}
    )
    side = F.when(commission > F.col("high"), "high").otherwise("low")
    return (
        lookup(commissioned_sales, bounds, group_keys, "inner", nulls_match=True)
        .filter(~commission.between(F.col("low"), F.col("high")))
        .select(*commissioned_sales.columns, "q1", "q3", side.alias("side"))
    )


def commission_stdev_check(
    spark: SparkSession, data_dir: str, high: float = 5000
) -> DataFrame:
    """Check that the standard deviation of Silver's commissions is within bounds."""
    return check_commission_spread(
        enrich_sales(*read_sales_tables(spark, data_dir)), high=high
    )


def rep_commission_outliers(
    spark: SparkSession, data_dir: str, z_threshold: float = 2
) -> DataFrame:
    """Flag reps whose total commission is an outlier by z-score."""
    gold = compute_gold_totals(*read_sales_tables(spark, data_dir))
    return as_doubles(flag_outlying_reps(gold, z_threshold))


def clipped_commission_outliers(
    spark: SparkSession, data_dir: str, z_threshold: float = 3
) -> DataFrame:
    """Flag outlier reps by iterative sigma clipping and report the round that removed each."""
    transactions, reps, products = read_sales_tables(spark, data_dir)
    commissions = compute_rep_totals(filter_closed_sales(transactions), reps, products)
    return as_doubles(clip_outlying_reps(commissions, z_threshold))


def sale_commission_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales whose commission is an IQR outlier for their category and rate."""
    return as_doubles(
        find_outlying_sales(enrich_sales(*read_sales_tables(spark, data_dir)))
    )
