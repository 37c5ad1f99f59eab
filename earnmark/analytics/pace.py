"""Rolling sales and cohort analysis. Windows run over daily or quarterly totals, not raw sales."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import as_doubles, ratio, sum_or_zero
from earnmark.functions.periods import quarter_number, quarter_of
from earnmark.operators.enrich import filter_closed_sales
from earnmark.sources.datasets import read_input, read_inputs


def trailing_sales(transactions: DataFrame) -> DataFrame:
    """Compute trailing 30/90-calendar-day totals and days since the prior sale, per rep and sale date."""
    daily_sales = (
        filter_closed_sales(transactions)
        .dropna(subset=["rep_id", "date"])
        .groupBy("rep_id", "date")
        .agg(sum_or_zero("amount").alias("day_sales"), F.count("*").alias("deals"))
        .withColumn("day", F.unix_date("date"))
    )
    rep_window = Window.partitionBy("rep_id").orderBy("day")

    def trailing_sum(column: str, num_days: int) -> Column:
        return F.sum(column).over(rep_window.rangeBetween(1 - num_days, 0))

    return daily_sales.select(
        "rep_id",
        "date",
        "day_sales",
        trailing_sum("day_sales", 30).alias("sales_30d"),
        trailing_sum("day_sales", 90).alias("sales_90d"),
        trailing_sum("deals", 90).alias("deals_90d"),
        (F.col("day") - F.lag("day").over(rep_window)).alias("days_since_previous"),
    )


def cohort_activity(transactions: DataFrame, reps: DataFrame) -> DataFrame:
    """Compute quarterly retention and sales of known reps, in cohorts by quarter of first sale."""
    quarterly_sales = (
        filter_closed_sales(transactions)
        .dropna(subset=["date"])
        .groupBy("rep_id", quarter_of("date").alias("quarter"))
        .agg(sum_or_zero("amount").alias("sales"))
        .join(reps.select("rep_id").distinct(), "rep_id")
        .withColumn("cohort", F.min("quarter").over(Window.partitionBy("rep_id")))
    )
    cohort_age = quarter_number("quarter") - quarter_number("cohort")
    # Every member is active in the cohort's first quarter, so the maximum is the cohort size.
    cohort_size = F.max("active_reps").over(Window.partitionBy("cohort"))
    return (
        quarterly_sales.groupBy("cohort", cohort_age.alias("quarters_since"))
        .agg(F.count("*").alias("active_reps"), F.sum("sales").alias("total_sales"))
        .withColumn("cohort_reps", cohort_size)
        .select(
            "cohort",
            "quarters_since",
            "cohort_reps",
            "active_reps",
            ratio("active_reps", "cohort_reps").alias("active_share"),
            "total_sales",
            ratio("total_sales", "active_reps").alias("sales_per_active_rep"),
        )
    )


def trailing_rep_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's trailing 30- and 90-day sales for every day with a sale."""
    return as_doubles(trailing_sales(read_input(spark, data_dir, "sales_transactions")))


def rep_cohort_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly activity for cohorts of reps who made their first sale in the same quarter."""
    tables = read_inputs(spark, data_dir, "sales_transactions", "sales_reps")
    return as_doubles(cohort_activity(*tables))
