"""Transaction completeness checks: id sequence gaps, daily volume anomalies and backdating."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import as_doubles, or_zero, sum_or_zero
from earnmark.functions.periods import month_of
from earnmark.functions.text import full_match
from earnmark.operators.enrich import with_decimal_amount
from earnmark.operators.ordered import previous_row, with_prefix_aggregates
from earnmark.scratch import materialize
from earnmark.sources.datasets import read_input

ID_PREFIX = "TXN"


def parse_id_numbers(transactions: DataFrame) -> DataFrame:
    """Filter to transactions with a well-formed id and extract its sequence `number`."""
    txn_id = F.col("txn_id")
    sequence_number = F.substr(txn_id, F.lit(len(ID_PREFIX) + 1)).try_cast("long")
    is_valid_id = full_match(txn_id, ID_PREFIX + "[0-9]{1,18}")
    return transactions.filter(is_valid_id).withColumn("number", sequence_number)


def find_id_gaps(transactions: DataFrame) -> DataFrame:
    """Find ranges of missing numbers between the minimum and maximum well-formed transaction ids.

    Each row is exploded into its sequence number n and n + 1. A number that appears only as n + 1
    starts a gap, and one that appears only as n ends it. Only these boundaries are sorted and
    missing numbers are never enumerated, so the cost is independent of gap size.
    """
    is_original = F.col("step") == 0
    boundaries = (
        parse_id_numbers(transactions)
        .withColumn("step", F.explode(F.lit([0, 1])))
        .groupBy((F.col("number") + F.col("step")).alias("number"))
        .agg(
            F.bool_or(is_original).alias("present"),
            F.bool_or(~is_original).alias("preceded"),
            F.min(F.when(is_original, F.col("date"))).alias("date_after"),
            F.max(F.when(~is_original, F.col("date"))).alias("date_before"),
        )
        .filter(F.col("present") != F.col("preceded"))
    )
    return (
        with_prefix_aggregates(
            boundaries, [], ["number"], opening=previous_row("number", "date_before")
        )
        .filter(F.col("present") & F.col("opening").isNotNull())
        .select(
            F.col("opening.number").alias("first_missing"),
            (F.col("number") - 1).alias("last_missing"),
            (F.col("number") - F.col("opening.number")).alias("missing_count"),
            "opening.date_before",
            "date_after",
        )
    )


def flag_daily_volumes(transactions: DataFrame) -> DataFrame:
    """Compare each day's row count with the median for that weekday over the previous four weeks.

    Counts below half the median are flagged 'low', and those above twice the median 'high'. Days
    with no rows are included because they are the strongest sign of missing data.
    """
    observed_counts = materialize(
        transactions.filter(F.col("date").isNotNull()).groupBy("date").count()
    )
    date_spine = observed_counts.agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    ).select(
        "first",
        F.explode(F.sequence(F.lit(0), F.datediff("last", "first"))).alias("day"),
    )
    daily_counts = (
        date_spine.select(F.date_add("first", "day").alias("date"))
        .join(observed_counts, "date", "left")
        .select("date", or_zero("count").alias("row_count"))
    )
    weekday_window = Window.partitionBy(F.dayofweek("date")).orderBy("date")
    lagged_counts = [
        F.lag("row_count", weeks).over(weekday_window) for weeks in (1, 2, 3, 4)
    ]
    middle_two_sum = (
        sum(lagged_counts) - F.least(*lagged_counts) - F.greatest(*lagged_counts)
    )
    count = F.col("row_count")
    expected = F.col("expected")
    flag = (
        F.when(expected.isNull(), "unknown")
        .when(count < expected / 2, "low")
        .when(count > expected * 2, "high")
        .otherwise("normal")
    )
    return daily_counts.withColumn("expected", middle_two_sum / 2).withColumn(
        "flag", flag
    )


def measure_booking_delays(
    transactions: DataFrame, bucket_size: int, grace_days: int
) -> DataFrame:
    """Count deals entered more than `grace_days` after month end, per month of sale.

    The table has no entry timestamp, but ids are sequential and most deals are entered on the sale
    date. The entry date is therefore estimated as the median date in each bucket of `bucket_size`
    consecutive ids. The median is computed from counts per date, so each window partition has at
    most one row per date, even when ids are heavily duplicated.
    """
    bucket_window = Window.partitionBy("run")
    reaches_median = 2 * F.sum("deals").over(bucket_window.orderBy("date")) >= F.sum(
        "deals"
    ).over(bucket_window)
    daily_totals = (
        with_decimal_amount(parse_id_numbers(transactions.dropna(subset=["date"])))
        .groupBy(
            F.call_function("div", F.col("number"), F.lit(bucket_size)).alias("run"),
            "date",
        )
        .agg(F.count("*").alias("deals"), F.sum("amount").alias("amount"))
        .withColumn("past_half", reaches_median)
        .withColumn(
            "entered",
            F.min(F.when(F.col("past_half"), F.col("date"))).over(bucket_window),
        )
    )

    def sum_late_bookings(metric: str) -> Column:
        is_late = F.datediff("entered", F.last_day("date")) > grace_days
        return sum_or_zero(F.when(is_late, F.col(metric))).alias(f"late_{metric}")

    return daily_totals.groupBy(month_of("date").alias("month")).agg(
        F.sum("deals").alias("deals"),
        sum_late_bookings("deals"),
        sum_late_bookings("amount"),
        F.greatest(F.max(F.datediff("entered", "date")), F.lit(0)).alias(
            "longest_delay"
        ),
    )


def txn_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the transaction id sequence."""
    return find_id_gaps(read_input(spark, data_dir, "sales_transactions"))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with unusually low or high transaction volume, and days missing from the feed."""
    return flag_daily_volumes(read_input(spark, data_dir, "sales_transactions"))


def booking_delays(
    spark: SparkSession, data_dir: str, bucket_size: int = 50, grace_days: int = 5
) -> DataFrame:
    """Report monthly totals of deals estimated to have been entered after month-end close."""
    transactions = read_input(spark, data_dir, "sales_transactions")
    return as_doubles(measure_booking_delays(transactions, bucket_size, grace_days))
