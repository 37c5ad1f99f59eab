"""Approximate aggregations using bounded-size sketches to avoid shuffling all sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.periods import month_of, quarter_of
from earnmark.lake.layout import Lake
from earnmark.operators.enrich import filter_closed_sales, enrich_sales
from earnmark.sources.datasets import read_input, read_sales_tables

COVERAGE_SKETCHES = "gold/coverage_sketches"

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2**14 HyperLogLog registers take 16 KiB and give a standard error of 0.8 %.
COVERAGE_REGISTER_BITS = 14
COVERAGE_DIMENSIONS = ("reps", "products", "pairs")


def commission_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of commission per region and category."""
    percentiles = (50, 90, 99)
    commission = F.col("commission_amt").cast("double")
    estimates = F.percentile_approx(
        commission, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        silver.groupBy("region", "category")
        .agg(
            F.count("commission_amt").alias("sales"),
            *(
                estimates[index].alias(f"p{percent}")
                for index, percent in enumerate(percentiles)
            ),
        )
        .filter(F.col("sales") > 0)
    )


def build_coverage_sketches(transactions: DataFrame) -> DataFrame:
    """Build monthly closed-sale counts and mergeable HLL sketches of reps, products and pairs."""

    def build_sketch(*id_cols: str) -> Column:
        # Hash the ids first because the sketch ignores empty strings.
        all_non_null = sum(F.isnull(name).cast("int") for name in id_cols) == 0
        return F.hll_sketch_agg(
            F.when(all_non_null, F.xxhash64(*id_cols)), COVERAGE_REGISTER_BITS
        )

    return (
        filter_closed_sales(transactions)
        .dropna(subset=["date"])
        .groupBy(month_of("date").alias("month"))
        .agg(
            F.count("*").alias("sales"),
            build_sketch("rep_id").alias("reps"),
            build_sketch("product_id").alias("products"),
            build_sketch("rep_id", "product_id").alias("pairs"),
        )
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct reps, products and pairs per month, quarter and year."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("month", grain).alias("period_start")
        )
        for grain in ("month", "quarter", "year")
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("sales").alias("sales"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
                for name in COVERAGE_DIMENSIONS
            ),
        )
    )


def find_dominant_keys(transactions: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the reps, products and rep-product pairs in at least `share` of a quarter's closed sales.

    A frequent-items sketch per quarter estimates each key's frequency to within `share` / 5. The
    cutoff is 0.75 * `share`, so no key above `share` is missed and no key below `share` / 2 is
    returned.
    """
    top_k = int(2 / share)
    max_items_tracked = int(20 / share)
    rep = F.col("rep_id")
    product = F.col("product_id")
    # Encode each pair as one string, prefixed with the rep id's length so it decodes unambiguously.
    pair = F.concat(F.lpad(F.length(rep).cast("string"), 10, "0"), rep, product)
    keys = {"rep": rep, "product": product, "pair": pair}
    top_k_aggs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.call_function(
                "approx_top_k", key, F.lit(top_k), F.lit(max_items_tracked)
            ).alias("top"),
        )
        for kind, key in keys.items()
    ]
    frequent_items = (
        filter_closed_sales(transactions)
        .dropna(subset=["date"])
        .groupBy(quarter_of("date").alias("quarter"))
        .agg(F.count("*").alias("quarter_sales"), F.array(*top_k_aggs).alias("tops"))
        .select("quarter", "quarter_sales", F.inline("tops"))
        .select("quarter", "quarter_sales", "kind", F.inline("top"))
    )
    kind, item = F.col("kind"), F.col("item")
    rep_id_length = F.substring(item, 1, 10).try_cast("int")
    rep_id = F.when(kind == "rep", item).when(
        kind == "pair", F.substring(item, 11, rep_id_length)
    )
    product_id = F.when(kind == "product", item).when(
        kind == "pair", F.substr(item, rep_id_length + 11)
    )
    is_dominant = item.isNotNull() & (
        F.col("count") >= F.col("quarter_sales") * share * 0.75
    )
    return frequent_items.filter(is_dominant).select(
        "quarter",
        "kind",
        rep_id.alias("rep_id"),
        product_id.alias("product_id"),
        "quarter_sales",
        F.col("count").alias("estimated_sales"),
    )


def approx_commission_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of commission per sale, to guide quality check bounds."""
    return commission_quantiles(enrich_sales(*read_sales_tables(spark, data_dir)))


def approx_distinct_coverage(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches and estimate distinct reps, products and pairs with sales per period."""
    sketch_table = Lake(spark, lake_dir).table(COVERAGE_SKETCHES)
    sketch_table.replace(
        build_coverage_sketches(read_input(spark, data_dir, "sales_transactions"))
    )
    return estimate_coverage(sketch_table.read())


def approx_dominant_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Return the heavy-hitter reps, products and rep-product pairs in each quarter's closed sales."""
    return find_dominant_keys(read_input(spark, data_dir, "sales_transactions"), share)
