"""Commission breakdowns by product and category."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import COMMISSION, as_doubles, ratio, sum_or_zero
from earnmark.operators.enrich import filter_closed_sales, enrich_sales
from earnmark.operators.ordered import rows_before, with_prefix_aggregates, sum_before
from earnmark.operators.totals import compute_rep_totals
from earnmark.schemas import CATEGORIES
from earnmark.scratch import materialize, materialize_with_metrics
from earnmark.sources.datasets import read_sales_tables

# Cumulative percent thresholds. A product gets the first class whose threshold the products ranked
# above it have not reached.
ABC_LIMITS = {"A": 80, "B": 95}


def pivot_by_category(
    transactions: DataFrame, reps: DataFrame, products: DataFrame
) -> DataFrame:
    """Pivot each rep's commission into one column per category and add the amount-weighted margin."""
    category = F.col("category")

    def sum_commission_if(condition: Column, label: str) -> Column:
        return sum_or_zero(F.when(condition, F.col("total_commission"))).alias(
            f"{label}_commission"
        )

    return (
        compute_rep_totals(
            filter_closed_sales(transactions), reps, products, ["category"]
        )
        .groupBy("rep_id")
        .agg(
            *(sum_commission_if(category == name, name.lower()) for name in CATEGORIES),
            sum_commission_if(category.isNull() | ~category.isin(*CATEGORIES), "other"),
            ratio(F.sum("gross_margin"), F.sum("priced_sales")).alias(
                "weighted_margin"
            ),
        )
    )


def get_top_products(
    transactions: DataFrame, reps: DataFrame, products: DataFrame, top: int = 3
) -> DataFrame:
    """Return each rep's top products by commission, with their share of the rep's total.

    Rep totals are aggregated separately so the window has only a rank and a limit, which Spark
    applies in each task before the shuffle.
    """
    commissions = materialize(
        compute_rep_totals(
            filter_closed_sales(transactions), reps, products, ["product_id"]
        )
        .select(
            "rep_id",
            "product_id",
            F.col("priced_rows").alias("sales"),
            "total_commission",
        )
        .dropna()
    )
    rep_totals = commissions.groupBy("rep_id").agg(
        F.sum("total_commission").alias("overall")
    )
    rank_window = Window.partitionBy("rep_id").orderBy(
        F.desc("total_commission"), "product_id"
    )
    share = ratio("total_commission", "overall").alias("commission_share")
    return (
        commissions.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .join(rep_totals, "rep_id")
        .select("rep_id", "position", "product_id", "sales", "total_commission", share)
    )


def classify_products(silver: DataFrame) -> DataFrame:
    """Rank products by margin net of commission and assign ABC classes by cumulative share.

    Products with a zero or negative net margin get class 'loss' and a null share.
    """
    sale_net_margin = F.col("amount") * F.col("margin_pct") - F.col("commission_amt")
    net_margin = F.col("net_margin")
    product_margins, metrics = materialize_with_metrics(
        silver.groupBy("product_id")
        .agg(F.sum(sale_net_margin).cast(COMMISSION).alias("net_margin"))
        .dropna(),
        profit=sum_or_zero(F.when(net_margin > 0, net_margin)),
    )
    profit = F.lit(metrics["profit"]).cast(COMMISSION)
    ranked = with_prefix_aggregates(
        product_margins,
        [],
        [net_margin.desc(), "product_id"],
        ahead=rows_before(),
        net_ahead=sum_before(net_margin),
    )
    preceding_margin = F.col("net_ahead").cast(COMMISSION)
    abc_class = F.coalesce(
        F.when(net_margin <= 0, "loss"),
        *(
            F.when(preceding_margin * 100 < profit * limit, name)
            for name, limit in ABC_LIMITS.items()
        ),
        F.lit("C"),
    )
    return ranked.select(
        "product_id",
        net_margin,
        (F.col("ahead") + 1).alias("position"),
        F.when(net_margin > 0, ratio(preceding_margin + net_margin, profit)).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def rep_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's commission by product category, with the amount-weighted margin."""
    return as_doubles(pivot_by_category(*read_sales_tables(spark, data_dir)))


def top_products_per_rep(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return each rep's top products by commission."""
    return as_doubles(get_top_products(*read_sales_tables(spark, data_dir), top))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ABC classification of products by their share of margin net of commission."""
    return as_doubles(
        classify_products(enrich_sales(*read_sales_tables(spark, data_dir)))
    )
