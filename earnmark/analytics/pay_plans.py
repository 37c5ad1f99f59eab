"""Cost models for alternative compensation plans: rate tables, an accelerator and a bonus pool."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import (
    COMMISSION,
    GROSS_MARGIN,
    MARGIN,
    RATE,
    SALES_TOTAL,
    WHOLE_NUMBER,
    as_doubles,
    or_zero,
    sum_or_zero,
)
from earnmark.functions.periods import month_of
from earnmark.functions.rates import STANDARD_PLAN, RatePlan
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.frames import union_all
from earnmark.operators.joins import lookup, sparse_lookup
from earnmark.operators.ordered import rows_before, with_prefix_aggregates, sum_before
from earnmark.operators.totals import GOLD_KEYS, compute_rep_totals, sum_sales_per_rep
from earnmark.scratch import materialize, materialize_with_metrics
from earnmark.sources.datasets import read_input, read_inputs, read_sales_tables


def compare_rate_plans(
    transactions: DataFrame, reps: DataFrame, products: DataFrame, rate_table: DataFrame
) -> DataFrame:
    """Compare each plan's cost with the standard rates per region, counting reps who gain or lose.

    Sales are aggregated to gross margin per rep and tier once; each plan reprices those totals.
    `rate_table` has `plan_name`, `tier` and `rate`; tiers missing from a plan use the base rate.
    """
    margins = compute_rep_totals(
        filter_closed_sales(transactions), reps, products, ["region", "tier"]
    )
    plan_rates = (
        reps.select(F.explode(F.array("tier", F.lit(None))).alias("tier"))
        .distinct()
        .join(rate_table.select("plan_name").distinct())
        .join(rate_table, ["plan_name", "tier"], "left")
        .withColumn(
            "rate", F.coalesce(F.col("rate").cast(RATE), F.lit(STANDARD_PLAN.base_rate))
        )
    )
    per_rep = (
        lookup(
            margins,
            materialize(plan_rates),
            ["tier"],
            "inner",
            nulls_match=True,
            skew_from=reps,
        )
        .groupBy("plan_name", "region", "rep_id")
        .agg(
            sum_or_zero("total_commission").cast(COMMISSION).alias("standard"),
            sum_or_zero(F.col("gross_margin") * F.col("rate"))
            .cast(COMMISSION)
            .alias("proposed"),
        )
    )
    standard = F.col("standard")
    proposed = F.col("proposed")
    has_rep_id = F.col("rep_id").isNotNull()
    return per_rep.groupBy("plan_name", "region").agg(
        F.sum(standard).alias("standard_commission"),
        F.sum(proposed).alias("plan_commission"),
        F.sum(proposed - standard).alias("difference"),
        F.count_if(has_rep_id & (proposed > standard)).alias("reps_gaining"),
        F.count_if(has_rep_id & (proposed < standard)).alias("reps_losing"),
    )


def apply_accelerator(
    transactions: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    uplift: Decimal = Decimal("0.5"),
    plan: RatePlan = STANDARD_PLAN,
) -> DataFrame:
    """Compute commission per Gold group, adding `uplift` times the rate on sales over quota.

    The sale that crosses quota is split, and refunds claw back the extra commission. Sale order
    matters only while the running total is near quota. Months that stay entirely below or above
    quota in any order are computed from their totals; only the rest are processed row by row.
    """
    catalog = products.groupBy(
        "product_id", F.col("margin_pct").cast(MARGIN).alias("margin_pct")
    )
    catalog = catalog.agg(F.count("*").alias("product_copies"))
    roster = reps.groupBy(*GOLD_KEYS).agg(F.count("*").alias("rep_copies"))
    # Sales with a null date sort last.
    sales = filter_closed_sales(transactions).withColumn(
        "month", F.coalesce(month_of("date"), F.lit(date.max))
    )

    monthly_totals = materialize(
        _classify_monthly_attainment(_with_margins(sales, catalog), roster)
    )
    monthly_margins = monthly_totals.select(
        *GOLD_KEYS,
        "sales",
        "gross_margin",
        F.when(F.col("standing") == "above", F.col("gross_margin")).alias(
            "margin_over_quota"
        ),
    )
    sale_margins = _compute_margin_over_quota(
        sales, catalog, monthly_totals.filter(F.col("standing") == "near")
    )

    rate = plan.rate_of(F.col("tier"))
    base = (F.sum("gross_margin").cast(GROSS_MARGIN) * rate).cast(COMMISSION)
    extra = (sum_or_zero("margin_over_quota").cast(GROSS_MARGIN) * rate).cast(
        COMMISSION
    ) * uplift
    return (
        union_all([monthly_margins, sale_margins])
        .groupBy(*GOLD_KEYS)
        .agg(
            _amount_over_quota(F.sum("sales")).alias("sales_over_quota"),
            base.alias("base_commission"),
            extra.alias("extra_commission"),
            (base + extra).alias("total_commission"),
        )
    )


def _amount_over_quota(total: Column) -> Column:
    excess = F.greatest(total - F.col("quota"), F.lit(0))
    return F.when(F.col("quota") > 0, excess).otherwise(0).cast(SALES_TOTAL)


def _with_margins(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join margins to sales. Duplicate catalog rows scale the amount instead of fanning out."""
    amount = or_zero("amount") * F.coalesce("product_copies", F.lit(1))
    return lookup(sales, catalog, ["product_id"]).withColumn(
        "value", amount.cast(SALES_TOTAL)
    )


def _classify_monthly_attainment(
    sales_with_margins: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return monthly totals per Gold group, with a `standing` of 'below', 'near' or 'above' quota."""
    value = F.col("value")
    preceding_window = (
        Window.partitionBy("rep_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    monthly_totals = (
        sales_with_margins.groupBy("rep_id", "month")
        .agg(
            F.sum(value).alias("sales"),
            F.sum(F.least(value, F.lit(0))).alias("refunds"),
            sum_or_zero(value * F.col("margin_pct")).alias("gross_margin"),
        )
        .withColumn("opening", or_zero(F.sum("sales").over(preceding_window)))
        .join(roster, "rep_id", "left")
        .fillna({"rep_copies": 1})
    )
    dtypes = dict.fromkeys(["opening", "sales", "refunds"], SALES_TOTAL) | {
        "gross_margin": GROSS_MARGIN
    }
    scaled_cols = {
        name: (F.col(name) * F.col("rep_copies")).cast(dtype)
        for name, dtype in dtypes.items()
    }
    lower_bound = F.col("opening") + F.col("refunds")
    upper_bound = F.col("opening") + F.col("sales") - F.col("refunds")
    standing = (
        F.when(_amount_over_quota(upper_bound) == 0, "below")
        .when(lower_bound >= F.col("quota"), "above")
        .otherwise("near")
    )
    return monthly_totals.withColumns(scaled_cols).withColumn("standing", standing)


def _compute_margin_over_quota(
    sales: DataFrame, catalog: DataFrame, near_quota: DataFrame
) -> DataFrame:
    """Compute the margin on the over-quota portion of each sale in the `near_quota` months."""
    join_keys = ["rep_id", "month"]
    order_cols = ["date", "txn_id", "amount", "margin_pct"]
    matched = materialize(
        sparse_lookup(
            sales, near_quota.select(*join_keys).distinct(), join_keys, "left_semi"
        )
    )
    running_totals = with_prefix_aggregates(
        _with_margins(matched, catalog).select(*join_keys, *order_cols, "value"),
        join_keys,
        [F.asc_nulls_last(name) for name in order_cols],
        sold=sum_before(F.col("value")),
    )
    total_before = (F.col("opening") + F.col("sold") * F.col("rep_copies")).cast(
        SALES_TOTAL
    )
    total_after = (total_before + F.col("value") * F.col("rep_copies")).cast(
        SALES_TOTAL
    )
    margin = (
        _amount_over_quota(total_after) - _amount_over_quota(total_before)
    ) * F.col("margin_pct")
    return lookup(running_totals, near_quota, join_keys, "inner").select(
        *GOLD_KEYS, margin.cast(GROSS_MARGIN).alias("margin_over_quota")
    )


def allocate_pool(
    transactions: DataFrame, reps: DataFrame, pool_cents: int
) -> DataFrame:
    """Allocate a bonus pool pro rata among known reps with positive sales, exact to the cent.

    Uses the largest remainder method: shares are rounded down and the unallocated cents go to the
    largest remainders, with ties broken by the smaller `rep_id`.
    """
    eligible_reps, metrics = materialize_with_metrics(
        sum_sales_per_rep(transactions)
        .filter(F.col("total_sales") > 0)
        .join(reps.select("rep_id").distinct(), "rep_id")
        .select(
            "rep_id", (F.col("total_sales") * 100).cast("long").alias("sales_cents")
        ),
        all_cents=sum_or_zero(F.col("sales_cents").cast(WHOLE_NUMBER)),
    )
    total_cents = F.lit(metrics["all_cents"]).cast(WHOLE_NUMBER)
    numerator = F.col("sales_cents").cast("decimal(19,0)") * F.lit(Decimal(pool_cents))
    shares = eligible_reps.withColumns(
        {
            "whole": F.call_function("div", numerator, total_cents),
            "remainder": numerator % total_cents,
        }
    )
    unallocated_cents = pool_cents - shares.agg(F.sum("whole")).scalar()
    ranked = with_prefix_aggregates(
        shares, [], [F.desc("remainder"), "rep_id"], ahead=rows_before()
    )
    bonus = F.col("whole") + (F.col("ahead") < unallocated_cents).cast("long")
    return ranked.select("rep_id", "sales_cents", bonus.alias("bonus_cents"))


def rate_plan_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare commission on closed sales under each plan in `rate_plans` with the standard rates."""
    plans = read_input(spark, data_dir, "rate_plans")
    return as_doubles(compare_rate_plans(*read_sales_tables(spark, data_dir), plans))


def accelerated_commissions(
    spark: SparkSession, data_dir: str, uplift: float = 0.5
) -> DataFrame:
    """Compute commission with an accelerated rate (1.5x by default) on sales over quota."""
    return as_doubles(
        apply_accelerator(*read_sales_tables(spark, data_dir), Decimal(str(uplift)))
    )


def bonus_pool_allocation(
    spark: SparkSession, data_dir: str, pool_cents: int = 2_500_000_000
) -> DataFrame:
    """Allocate a bonus pool among reps in proportion to their closed sales."""
    return allocate_pool(
        *read_inputs(spark, data_dir, "sales_transactions", "sales_reps"), pool_cents
    )
