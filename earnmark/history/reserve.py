"""Reserve estimates for expected future clawbacks of booked commission."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import COMMISSION, as_doubles, or_zero, ratio, sum_or_zero
from earnmark.functions.periods import month_number, month_of
from earnmark.history.adjustments import adjustment_ledger
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.frames import union_all
from earnmark.operators.joins import sparse_lookup
from earnmark.operators.totals import compute_rep_totals
from earnmark.scratch import materialize
from earnmark.sources.datasets import read_input, read_sales_tables


def build_development_triangle(
    transactions: DataFrame, ledger: DataFrame, reps: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the development triangle: the net `amount` posted per sale `month` and `lag` in months.

    The originally booked commission has a null lag. A deal's adjustments are attributed to the
    month of its earliest closed row; deals that were not originally closed are excluded.
    """
    sales = (
        filter_closed_sales(transactions)
        .dropna(subset=["date"])
        .withColumn("month", month_of("date"))
    )
    bookings = compute_rep_totals(sales, reps, products, ["month"]).select(
        "month", F.col("total_commission").alias("amount")
    )
    postings = materialize(
        ledger.groupBy("txn_id", F.col("month").alias("posted")).agg(
            F.sum("delta").cast(COMMISSION).alias("amount")
        )
    )
    lag = F.greatest(month_number("posted") - month_number("month"), F.lit(0))
    adjustments = (
        sparse_lookup(
            sales, postings.select("txn_id").distinct(), ["txn_id"], "left_semi"
        )
        .groupBy("txn_id")
        .agg(F.min("month").alias("month"))
        .join(postings, "txn_id")
        .select("month", lag.alias("lag"), "amount")
    )
    total = sum_or_zero("amount").cast(COMMISSION).alias("amount")
    return union_all([bookings, adjustments]).groupBy("month", "lag").agg(total)


def estimate_reserve(triangle: DataFrame, last_month: date, horizon: int) -> DataFrame:
    """Return commission `booked`, `adjusted` to date and the `reserve` per sale month up to `last_month`.

    The loss rate on booked commission at each lag up to `horizon` is estimated from the months that
    have reached that lag. Each month's reserve applies the rates for its remaining lags.
    Postings after `last_month` are ignored, so an earlier month-end close can be reproduced.
    """
    age_months = month_number(F.lit(last_month)) - month_number("month")
    lag, lags = F.col("lag"), range(1, horizon + 1)

    def sum_where(condition: Column, value: Column) -> Column:
        return sum_or_zero(F.when(condition, value)).cast(COMMISSION)

    amount, booked = F.col("amount"), F.col("booked")
    monthly_totals = materialize(
        triangle.filter(or_zero(lag) <= age_months)
        .groupBy("month")
        .agg(
            sum_where(lag.isNull(), amount).alias("booked"),
            sum_where(lag.isNotNull(), amount).alias("adjusted"),
            *(sum_where(lag == k, -amount).alias(f"lost_{k}") for k in lags),
        )
    )
    loss_rates = monthly_totals.agg(
        *(
            or_zero(ratio(F.sum(f"lost_{k}"), sum_where(age_months >= k, booked)))
            for k in lags
        )
    ).first()
    remaining_rates = (
        F.when(age_months < k, rate).otherwise(0) for k, rate in zip(lags, loss_rates)
    )
    return monthly_totals.select(
        "month", "booked", "adjusted", (booked * sum(remaining_rates)).alias("reserve")
    )


def clawback_reserve(
    spark: SparkSession, data_dir: str, last_month: str = "2024-12", horizon: int = 12
) -> DataFrame:
    """Estimate the clawback reserve for each sale month from historical adjustments."""
    closing_month = date.fromisoformat(f"{last_month}-01")
    transactions, reps, products = read_sales_tables(spark, data_dir)
    changes = read_input(spark, data_dir, "txn_changes")
    ledger = adjustment_ledger(transactions, changes, reps, products)
    triangle = build_development_triangle(transactions, ledger, reps, products)
    return as_doubles(estimate_reserve(triangle, closing_month, horizon))
