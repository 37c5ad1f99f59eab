"""Commission accounting: amortization, year-over-year variance and pay concentration."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import (
    SALES_TOTAL,
    as_doubles,
    prorate,
    ratio,
    sum_or_zero,
    round_to_cent,
)
from earnmark.functions.periods import month_of, quarter_of
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.joins import lookup
from earnmark.operators.ordered import rows_before, with_prefix_aggregates, sum_before
from earnmark.operators.totals import compute_rep_totals
from earnmark.scratch import materialize
from earnmark.sources.datasets import read_sales_tables

# Amortization term in months per category. Unlisted categories are expensed immediately.
AMORTIZATION_MONTHS = {"Software": 36, "Hardware": 24, "Services": 12}


def amortize_commissions(
    transactions: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    terms: Mapping[str, int],
) -> DataFrame:
    """Return `capitalized`, `amortized` and `deferred` commission per region, category and month.

    Commission is amortized straight-line from the month it is earned. Only the cumulative amount
    is reduced to whole cents, so instalments sum exactly and every balance ends at 0. The schedule
    is built from monthly totals rather than individual sales.
    """
    sales = (
        filter_closed_sales(transactions)
        .dropna(subset=["date"])
        .withColumn("month", month_of("date"))
    )
    group_keys = ["region", "category"]
    term_cases = [
        F.when(F.col("category") == name, months) for name, months in terms.items()
    ]
    age = F.col("age")
    schedule = (
        compute_rep_totals(sales, reps, products, [*group_keys, "month"])
        .groupBy(*group_keys, "month")
        .agg(round_to_cent(F.sum("total_commission")).alias("cost"))
        .dropna(subset=["cost"])
        .withColumn("term", F.coalesce(*term_cases, F.lit(1)))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("term") - 1, F.lit(1))))
    )
    instalment = prorate("cost", age + 1, "term") - prorate("cost", age, "term")
    cumulative_window = Window.partitionBy(*group_keys).orderBy("month")
    return (
        schedule.groupBy(*group_keys, F.add_months("month", age).alias("month"))
        .agg(
            sum_or_zero(F.when(age == 0, F.col("cost"))).alias("capitalized"),
            F.sum(instalment).alias("amortized"),
        )
        .withColumn(
            "deferred",
            F.sum(F.col("capitalized") - F.col("amortized")).over(cumulative_window),
        )
    )


def compute_yoy_variance(
    transactions: DataFrame, reps: DataFrame, products: DataFrame
) -> DataFrame:
    """Decompose the year-over-year change in each region's quarterly commission.

    Commission is deals * mean amount * margin * rate. Each factor's effect is found by sequential
    substitution, so the effects sum to the total change to the cent. Only sales with a commission
    are included, and an effect that would divide by 0 is null.
    """
    sales = filter_closed_sales(transactions).withColumn("quarter", quarter_of("date"))
    metrics = F.struct(
        "quarter",
        F.sum("priced_rows").alias("deals"),
        F.sum("priced_sales").alias("sales"),
        round_to_cent(F.sum("gross_margin")).alias("gross_margin"),
        round_to_cent(F.sum("total_commission")).alias("commission"),
    )
    yoy_window = Window.partitionBy("region", F.quarter("quarter")).orderBy("quarter")
    current, prior = F.col("now"), F.col("then")
    quarterly_totals = (
        compute_rep_totals(sales, reps, products, ["region", "quarter"])
        .dropna(subset=["quarter", "total_commission"])
        .groupBy("region", "quarter")
        .agg(metrics.alias("now"))
        .withColumn("then", F.lag(current).over(yoy_window))
        .filter(F.add_months(prior["quarter"], 12) == F.col("quarter"))
    )
    scaled_commissions = [
        prorate(prior["commission"], current[basis], prior[basis])
        for basis in ("deals", "sales", "gross_margin")
    ]
    steps = [prior["commission"], *scaled_commissions, current["commission"]]
    effects = [
        (after - before).alias(f"{factor}_effect")
        for factor, before, after in zip(
            ("volume", "size", "margin", "rate"), steps, steps[1:]
        )
    ]
    prior_commission = steps[0].alias("prior_commission")
    commission = steps[-1].alias("commission")
    return quarterly_totals.select(
        "region", "quarter", prior_commission, *effects, commission
    )


def measure_concentration(commissions: DataFrame) -> DataFrame:
    """Measure commission concentration per region among reps with positive commission.

    `commissions` has one `total_commission` per rep and region. `gini` is 0 if all reps earn the
    same and approaches 1 if one earns everything. The top shares cover the top 1 and 10 percent,
    rounded up to whole reps. `reps_for_half` is the fewest reps who together earn half the total.
    """
    pay = F.col("pay")
    rep_count = F.col("reps")
    total = F.col("total_commission")
    earners = materialize(
        commissions.dropna(subset=["region"])
        .select("region", round_to_cent("total_commission").alias("pay"))
        .filter(pay > 0)
    )
    region_totals = earners.groupBy("region").agg(
        F.count("*").alias("reps"),
        F.sum(pay).cast(SALES_TOTAL).alias("total_commission"),
    )
    ranked = with_prefix_aggregates(
        earners,
        ["region"],
        [pay.desc()],
        ahead=rows_before(),
        pay_ahead=sum_before(pay),
    )

    def top_share(percent: int) -> Column:
        top_pay = F.sum(F.when(F.col("ahead") * 100 < rep_count * percent, pay))
        return ratio(top_pay, total).alias(f"top_{percent}_share")

    # Sum of all pairwise differences: a rep's pay is added once per lower-ranked rep and
    # subtracted once per higher-ranked rep.
    pairwise_diff_sum = F.sum(pay * (rep_count - 1 - 2 * F.col("ahead")))
    return (
        lookup(
            ranked, materialize(region_totals), ["region"], "inner", skew_from=earners
        )
        .groupBy(*region_totals.columns)
        .agg(
            ratio(pairwise_diff_sum, total * rep_count).alias("gini"),
            top_share(1),
            top_share(10),
            F.count_if(F.col("pay_ahead") * 2 < total).alias("reps_for_half"),
        )
    )


def commission_amortization(
    spark: SparkSession, data_dir: str, terms: Mapping[str, int] = AMORTIZATION_MONTHS
) -> DataFrame:
    """Return the monthly commission amortization schedule with the deferred balance."""
    return as_doubles(amortize_commissions(*read_sales_tables(spark, data_dir), terms))


def commission_variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each region's year-over-year commission change into volume, size, margin and rate."""
    return as_doubles(compute_yoy_variance(*read_sales_tables(spark, data_dir)))


def pay_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gini coefficient of commission and the top earners' shares per region."""
    transactions, reps, products = read_sales_tables(spark, data_dir)
    commissions = compute_rep_totals(
        filter_closed_sales(transactions), reps, products, ["region"]
    )
    return as_doubles(measure_concentration(commissions))
