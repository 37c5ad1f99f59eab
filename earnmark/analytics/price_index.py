"""Price indexes that separate price changes from shifts in product mix."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import ratio
from earnmark.functions.periods import month_of
from earnmark.operators.enrich import filter_closed_sales
from earnmark.sources.datasets import read_inputs


def compute_chained_price_index(
    transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute a monthly chained Fisher price index per category, with its first month as 1.

    A product's price is its mean positive closed amount in the month. `price_change` covers the
    `matched` products, those also sold in the prior month, and combines the Laspeyres and Paasche
    indexes weighted by deal count. It is 1 if no products match. A product listed in several
    categories is included in each.
    """
    current, prior = F.col("now"), F.col("then")
    metrics = F.struct(
        "month",
        F.count("*").alias("deals"),
        ratio(F.sum("amount"), F.count("*")).alias("price"),
    )
    lagged_metrics = F.lag(current).over(
        Window.partitionBy("product_id").orderBy("month")
    )
    monthly_prices = (
        filter_closed_sales(transactions)
        .filter(F.col("amount") > 0)
        .dropna(subset=["product_id", "date"])
        .withColumn("month", month_of("date"))
        .groupBy("product_id", "month")
        .agg(metrics.alias("now"))
        .withColumn("then", lagged_metrics)
        .withColumn(
            "then", F.when(F.add_months(prior["month"], 1) == F.col("month"), prior)
        )
    )

    def weighted_price_ratio(basket: Column) -> Column:
        deals = F.when(prior.isNotNull(), basket["deals"])
        return F.sum(deals * current["price"]) / F.sum(deals * prior["price"])

    price_change = F.coalesce(
        F.sqrt(weighted_price_ratio(prior) * weighted_price_ratio(current)), F.lit(1.0)
    )
    cumulative_window = Window.partitionBy("category").orderBy("month")
    return (
        monthly_prices.join(
            products.select("product_id", "category").distinct(), "product_id"
        )
        .groupBy("category", "month")
        .agg(
            F.count("*").alias("products"),
            F.count(prior).alias("matched"),
            price_change.alias("price_change"),
        )
        .withColumn("price_index", F.product("price_change").over(cumulative_window))
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly like-for-like price index per category, controlling for product mix."""
    return compute_chained_price_index(
        *read_inputs(spark, data_dir, "sales_transactions", "products")
    )
