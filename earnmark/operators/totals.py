"""Sales aggregations for the Gold layer and for Silver totals at any other grain.

Totals are stored as sums and counts, never as averages, so they can be re-aggregated, updated
incrementally, and rounded exactly:

- `sale_rows`: Silver rows; `num_transactions`: those with a `txn_id`;
- `total_sales` over `amount_rows` rows; `margin_sum` over `margin_rows` rows;
- `total_commission` over `priced_rows` rows, which have both an amount and a margin.

A sum over no rows is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.functions.money import (
    COMMISSION,
    GROSS_MARGIN,
    MARGIN,
    SALES_TOTAL,
    as_doubles,
    or_zero,
    ratio,
    sum_or_zero,
)
from earnmark.functions.rates import STANDARD_PLAN, RatePlan
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.joins import join_master_tables, lookup

REP_ATTRIBUTES = ("name", "region", "tier", "quota")
GOLD_KEYS = ("rep_id", *REP_ATTRIBUTES)

MARGIN_TOTAL = "decimal(22,3)"

COUNTS = ("sale_rows", "num_transactions", "amount_rows", "margin_rows", "priced_rows")
# Maps each sum column to its data type and its row count column.
SUMS = {
    "total_sales": (SALES_TOTAL, "amount_rows"),
    "margin_sum": (MARGIN_TOTAL, "margin_rows"),
    "total_commission": (COMMISSION, "priced_rows"),
}
MEASURES = (*COUNTS, *SUMS)


def aggregate_silver(
    silver: DataFrame, group_by: Sequence[str] = GOLD_KEYS
) -> DataFrame:
    """Aggregate existing Silver rows from a table or a stream."""
    return silver.groupBy(*group_by).agg(
        F.count("*").alias("sale_rows"),
        F.count("txn_id").alias("num_transactions"),
        F.count("amount").alias("amount_rows"),
        F.count("margin_pct").alias("margin_rows"),
        F.count("commission_amt").alias("priced_rows"),
        F.sum("amount").cast(SALES_TOTAL).alias("total_sales"),
        F.sum("margin_pct").cast(MARGIN_TOTAL).alias("margin_sum"),
        F.sum("commission_amt").cast(COMMISSION).alias("total_commission"),
    )


def merge_totals(totals: DataFrame, group_by: Sequence[str] = GOLD_KEYS) -> DataFrame:
    """Merge partial totals, including negative deltas, into one row per group."""
    sum_exprs = [
        F.when(F.sum(count_column) != 0, F.sum(name)).cast(data_type).alias(name)
        for name, (data_type, count_column) in SUMS.items()
    ]
    return totals.groupBy(*group_by).agg(
        *(F.sum(name).alias(name) for name in COUNTS), *sum_exprs
    )


def compute_margin_totals(
    sales: DataFrame,
    products: DataFrame,
    group_by: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Aggregate `sales` joined to `products`, without joining reps or applying commission rates.

    Returns `gross_margin` (amount * margin) and `priced_sales` (the amount it is based on) instead
    of a commission. `group_by` may include `sales` columns and `category`. The catalog is
    pre-aggregated to weights per product, so duplicate join keys scale the measures instead of
    fanning out rows. A sale with a `weight` of -1 is subtracted from the totals.
    """
    product_weights = products.groupBy(
        "product_id", *(name for name in group_by if name == "category")
    ).agg(
        F.count("*").alias("product_copies"),
        F.count("margin_pct").alias("margin_copies"),
        F.sum(F.col("margin_pct").cast(MARGIN)).alias("margins"),
    )
    factors = [
        F.coalesce("product_copies", F.lit(1)),
        or_zero("margin_copies"),
        F.col("margins"),
    ]
    if weight is not None:
        factors = [factor * weight for factor in factors]
    row_count, margin_count, margin_sum = factors
    amount = F.col("amount")

    def count_non_null(column: str, row_weight: Column) -> Column:
        return F.sum(F.when(F.col(column).isNotNull(), row_weight).otherwise(0))

    return (
        join_master_tables(sales, product_id=product_weights)
        .groupBy(*group_by)
        .agg(
            F.sum(row_count).alias("sale_rows"),
            count_non_null("txn_id", row_count).alias("num_transactions"),
            count_non_null("amount", row_count).alias("amount_rows"),
            F.sum(margin_count).alias("margin_rows"),
            count_non_null("amount", margin_count).alias("priced_rows"),
            F.sum(amount * row_count).cast(SALES_TOTAL).alias("total_sales"),
            F.sum(margin_sum).cast(MARGIN_TOTAL).alias("margin_sum"),
            F.sum(amount * margin_sum).cast(GROSS_MARGIN).alias("gross_margin"),
            F.sum(amount * margin_count).cast(SALES_TOTAL).alias("priced_sales"),
        )
    )


def compute_rep_weights(
    reps: DataFrame, group_by: Sequence[str], plan: RatePlan = STANDARD_PLAN
) -> DataFrame:
    """Return the row count and sum of commission rates per `rep_id` and `group_by` columns."""
    return reps.groupBy("rep_id", *group_by).agg(
        F.count("*").alias("rep_copies"),
        F.sum(plan.rate_of(F.col("tier"))).cast("decimal(13,4)").alias("rate_sum"),
    )


def compute_rep_totals(
    sales: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    group_by: Sequence[str] = (),
    weight: Column | None = None,
    plan: RatePlan = STANDARD_PLAN,
) -> DataFrame:
    """Compute enriched sales totals per `rep_id` and `group_by` columns without enriching each row.

    Extends `compute_margin_totals` with `total_commission`; `group_by` may also include rep
    attributes. Sales are aggregated before the join with reps, which avoids one join on the large
    table and lets map-side aggregation reduce skew from high-volume reps.
    """
    sale_columns = [name for name in group_by if name not in REP_ATTRIBUTES]
    margin_totals = compute_margin_totals(
        sales, products, ["rep_id", *sale_columns], weight
    )
    rep_weights = compute_rep_weights(
        reps, [name for name in group_by if name in REP_ATTRIBUTES], plan
    )
    if sale_columns:
        joined = lookup(margin_totals, rep_weights, ["rep_id"], skew_from=sales)
    else:
        joined = margin_totals.join(rep_weights, "rep_id", "left")

    rep_count = F.coalesce("rep_copies", F.lit(1))
    rate_sum = F.coalesce("rate_sum", F.lit(plan.base_rate))
    return joined.select(
        "rep_id",
        *group_by,
        *((F.col(name) * rep_count).alias(name) for name in COUNTS),
        (F.col("total_sales") * rep_count).cast(SALES_TOTAL).alias("total_sales"),
        (F.col("margin_sum") * rep_count).cast(MARGIN_TOTAL).alias("margin_sum"),
        (F.col("gross_margin") * rate_sum).cast(COMMISSION).alias("total_commission"),
        (F.col("gross_margin") * rep_count).cast(GROSS_MARGIN).alias("gross_margin"),
        (F.col("priced_sales") * rep_count).cast(SALES_TOTAL).alias("priced_sales"),
    )


def sum_sales_per_rep(transactions: DataFrame) -> DataFrame:
    """Sum closed sales per `rep_id`, treating nulls as 0, without joining any master table."""
    total_sales = sum_or_zero("amount").alias("total_sales")
    return filter_closed_sales(transactions).groupBy("rep_id").agg(total_sales)


def compute_gold_totals(
    transactions: DataFrame, reps: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the Gold totals directly from the three source tables."""
    totals = compute_rep_totals(
        filter_closed_sales(transactions), reps, products, REP_ATTRIBUTES
    )
    return totals.select(*GOLD_KEYS, *MEASURES)


def with_gold_ratios(totals: DataFrame) -> DataFrame:
    """Add unrounded average margin and quota attainment to produce the stored Gold schema."""
    return totals.select(
        *GOLD_KEYS,
        *MEASURES,
        ratio("margin_sum", "margin_rows").alias("avg_margin"),
        ratio("total_sales", "quota").alias("quota_attainment"),
    )


def select_gold_business_columns(gold: DataFrame) -> DataFrame:
    """Select the ten business columns of the Gold table, casting monetary values to double."""
    metric_columns = (
        "total_sales",
        "total_commission",
        "num_transactions",
        "avg_margin",
    )
    return as_doubles(gold.select(*GOLD_KEYS, *metric_columns, "quota_attainment"))
