"""Regional sales analytics: leaderboards, growth, pending exposure and the commission cube."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import as_doubles, or_zero, ratio, sum_or_zero
from earnmark.functions.periods import month_of, quarter_of
from earnmark.operators.enrich import filter_closed_sales, filter_pending_deals
from earnmark.operators.joins import sparse_lookup
from earnmark.operators.ordered import with_prefix_aggregates, sum_before
from earnmark.operators.totals import compute_rep_totals
from earnmark.scratch import materialize
from earnmark.sources.datasets import read_sales_tables

# Inclusive upper bound, in days, of each age band for open deals.
AGE_BANDS = {"0-30": 30, "31-90": 90, "91-365": 365}


def rank_sellers(
    transactions: DataFrame, reps: DataFrame, products: DataFrame, top: int = 10
) -> DataFrame:
    """Return the top reps by sales per region and quarter, with their share and previous rank.

    Ties share a rank and are all included. The previous rank can be arbitrarily low, so every
    distinct total is ranked, using a prefix sum that distributes a large region across tasks.
    """
    group_keys = ["region", "quarter"]
    sales = filter_closed_sales(transactions).dropna(subset=["date", "amount"])
    totals = materialize(
        compute_rep_totals(
            sales.withColumn("quarter", quarter_of("date")), reps, products, group_keys
        )
        .filter(F.col("region").isNotNull())
        .select(*group_keys, "rep_id", "total_sales")
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc("total_sales"))
    top_reps = totals.withColumn("sales_rank", F.rank().over(rank_window)).filter(
        F.col("sales_rank") <= top
    )
    region_totals = totals.groupBy(*group_keys).agg(
        F.sum("total_sales").alias("board_sales")
    )

    previous_totals = totals.withColumn(
        "quarter", F.add_months("quarter", 3)
    ).withColumnRenamed("total_sales", "previous_sales")
    previous_ranks = with_prefix_aggregates(
        previous_totals.groupBy(*group_keys, "previous_sales").count(),
        group_keys,
        [F.desc("previous_sales")],
        ahead=sum_before(F.col("count")),
    )
    return (
        top_reps.join(region_totals, group_keys)
        .join(previous_totals, [*group_keys, "rep_id"], "left")
        .join(previous_ranks, [*group_keys, "previous_sales"], "left")
        .select(
            *totals.columns,
            F.col("sales_rank").cast("long"),
            ratio("total_sales", "board_sales").alias("region_share"),
            (F.col("ahead") + 1).alias("previous_rank"),
        )
    )


def monthly_growth(
    transactions: DataFrame, reps: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute monthly sales and commission per region, with MoM and YoY sales growth.

    All regions share one contiguous range of months. Growth from a base of 0 or less is null.
    """
    sales = (
        filter_closed_sales(transactions)
        .dropna(subset=["date"])
        .withColumn("month", month_of("date"))
    )
    metric_cols = ("total_sales", "total_commission")
    monthly_totals = materialize(
        compute_rep_totals(sales, reps, products, ["region", "month"])
        .filter(F.col("region").isNotNull())
        .groupBy("region", "month")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    months = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    date_spine = (
        monthly_totals.select("region")
        .distinct()
        .withColumn("months", monthly_totals.agg(months).scalar())
        .select("region", F.explode("months").alias("month"))
    )

    def growth_rate(lag_months: int) -> Column:
        prior_sales = F.lag("total_sales", lag_months).over(
            Window.partitionBy("region").orderBy("month")
        )
        return F.when(
            prior_sales > 0, ratio(F.col("total_sales") - prior_sales, prior_sales)
        )

    return (
        date_spine.join(monthly_totals, ["region", "month"], "left")
        .withColumns({name: or_zero(name) for name in metric_cols})
        .withColumns(
            {"monthly_growth": growth_rate(1), "yearly_growth": growth_rate(12)}
        )
    )


def compute_pending_exposure(
    transactions: DataFrame, reps: DataFrame, products: DataFrame, as_of: str
) -> DataFrame:
    """Sum the amount and potential commission of pending deals by region and age band at `as_of`.

    Pending rows whose `txn_id` also appears as closed are excluded.
    """
    pending = filter_pending_deals(transactions)
    closed_ids, pending_ids = (
        df.select("txn_id") for df in (filter_closed_sales(transactions), pending)
    )
    matched_ids = sparse_lookup(
        closed_ids, materialize(pending_ids.distinct()), ["txn_id"], "left_semi"
    )
    settled_ids = materialize(matched_ids.distinct())
    age = F.datediff(F.lit(as_of).cast("date"), "date")
    band = F.coalesce(
        F.when(age.isNull() | (age < 0), "unknown"),
        *(F.when(age <= max_age, name) for name, max_age in AGE_BANDS.items()),
        F.lit("over_365"),
    )
    open_deals = sparse_lookup(
        pending, settled_ids, ["txn_id"], "left_anti"
    ).withColumn("age_band", band)
    return (
        compute_rep_totals(open_deals, reps, products, ["region", "age_band"])
        .groupBy("region", "age_band")
        .agg(
            F.sum("sale_rows").alias("deals"),
            F.count("rep_id").alias("reps"),
            F.sum(F.col("sale_rows") - F.col("priced_rows")).alias("unpriced_deals"),
            sum_or_zero("total_sales").alias("pending_amount"),
            sum_or_zero("total_commission").alias("potential_commission"),
        )
    )


def cube_commissions(
    transactions: DataFrame, reps: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute totals for every combination of region, tier and category, including subtotals.

    `total_level` is the grouping id: it adds 4, 2 and 1 when region, tier and category are rolled
    up, distinguishing subtotals from real nulls. The cube's 8x row expansion is applied to rep
    totals rather than individual sales.
    """
    dimensions = ["region", "tier", "category"]
    metrics = {
        "total_sales": F.sum("total_sales"),
        "total_commission": F.sum("total_commission"),
        "avg_margin": ratio(F.sum("margin_sum"), F.sum("margin_rows")),
        "num_transactions": F.sum("num_transactions"),
        "reps": F.count_distinct("rep_id"),
    }
    return (
        compute_rep_totals(
            filter_closed_sales(transactions), reps, products, dimensions
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("total_level", *dimensions, *metrics)
    )


def region_leaderboard(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top reps by sales per region and quarter, with their previous quarter's rank."""
    return as_doubles(rank_sellers(*read_sales_tables(spark, data_dir), top))


def region_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and commission per region, with MoM and YoY sales growth."""
    return as_doubles(monthly_growth(*read_sales_tables(spark, data_dir)))


def pending_exposure(
    spark: SparkSession, data_dir: str, as_of: str = "2024-12-31"
) -> DataFrame:
    """Return the commission payable if all pending deals closed, by region and age band."""
    return as_doubles(
        compute_pending_exposure(*read_sales_tables(spark, data_dir), as_of)
    )


def commission_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, commission and margin by region, tier and category, with all subtotals."""
    return as_doubles(cube_commissions(*read_sales_tables(spark, data_dir)))
