"""Commissions recomputed after normalizing codes and deduplicating records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import GROSS_MARGIN, MARGIN, as_doubles
from earnmark.functions.rates import STANDARD_PLAN, RatePlan
from earnmark.functions.text import empty_to_null, normalize_text
from earnmark.operators.changes import get_latest_per_key
from earnmark.operators.enrich import CLOSED, with_decimal_amount
from earnmark.operators.joins import lookup
from earnmark.sources.datasets import read_sales_tables

CODE_COLUMNS = ("txn_id", "rep_id", "product_id", "status", "tier")


def normalize_codes(df: DataFrame) -> DataFrame:
    """Trim and uppercase the id, status and tier columns, converting empty strings to null."""
    code_cols = [name for name in df.columns if name in CODE_COLUMNS]
    normalized = df.withColumns({name: normalize_text(name) for name in code_cols})
    return normalized.withColumns(
        {name: empty_to_null(F.col(name)) for name in code_cols}
    )


def compute_cleansed_commissions(
    transactions: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    plan: RatePlan = STANDARD_PLAN,
) -> DataFrame:
    """Compute commission per rep from normalized, deduplicated closed sales.

    The latest row per transaction is kept, with ties broken by the largest amount. When dimension
    rows conflict, a rep gets the highest rate and a product the lowest margin.
    """
    sales = normalize_codes(transactions).filter(
        (F.col("status") == CLOSED.upper()) & F.col("txn_id").isNotNull()
    )
    order_cols = ["date", "amount", "rep_id", "product_id"]
    deduplicated = with_decimal_amount(
        get_latest_per_key(sales.drop("status"), ["txn_id"], order_cols)
    )
    margins = (
        normalize_codes(products)
        .groupBy("product_id")
        .agg(F.min("margin_pct").cast(MARGIN).alias("margin_pct"))
    )
    normalized_plan = RatePlan(
        {tier.upper(): rate for tier, rate in plan.rates.items()}, plan.base_rate
    )
    max_rate = F.max(normalized_plan.rate_of(F.col("tier")))
    rates = normalize_codes(reps).groupBy("rep_id").agg(max_rate.alias("rate"))

    rate = F.coalesce("rate", F.lit(plan.base_rate))
    return (
        lookup(deduplicated, margins, ["product_id"], skew_from=sales)
        .groupBy("rep_id")
        .agg(
            F.count("*").alias("num_transactions"),
            F.sum("amount").alias("total_sales"),
            F.sum(F.col("amount") * F.col("margin_pct"))
            .cast(GROSS_MARGIN)
            .alias("gross_margin"),
        )
        .join(rates, "rep_id", "left")
        .select(
            "rep_id",
            rate.alias("commission_rate"),
            "num_transactions",
            "total_sales",
            (F.col("gross_margin") * rate).alias("total_commission"),
        )
    )


def cleansed_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commission per rep after normalizing codes and removing duplicates."""
    return as_doubles(compute_cleansed_commissions(*read_sales_tables(spark, data_dir)))
