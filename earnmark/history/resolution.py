"""Survival analysis of pending deals: time to resolution and outcome."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.operators.changes import is_delete
from earnmark.operators.enrich import CLOSED, filter_pending_deals
from earnmark.sources.datasets import read_inputs


def compute_deal_durations(
    transactions: DataFrame, changes: DataFrame, as_of: str
) -> DataFrame:
    """Return each pending deal's rep and the `week` in which it was resolved or last observed open.

    A deal opens with its earliest pending row, in the table or inserted by the change feed, and is
    resolved by its first close or delete. `won` is null if the deal is still open on `as_of`
    (right-censored). Weeks are counted from the open date, starting at 1.
    """
    as_of_date = F.lit(as_of).cast("date")
    change_date = F.col("changed_at").cast("date")
    inserted = filter_pending_deals(changes).filter(
        (F.col("op") == "insert") & (change_date <= as_of_date)
    )
    opened = (
        filter_pending_deals(transactions)
        .select("txn_id", "rep_id", "date")
        .union(inserted.select("txn_id", "rep_id", F.coalesce("date", change_date)))
        .filter(F.col("txn_id").isNotNull() & (F.col("date") <= as_of_date))
        .groupBy("txn_id")
        .agg(F.min(F.struct("date", "rep_id")).alias("start"))
    )
    resolved = (
        changes.filter(
            (is_delete() | (F.col("status") == CLOSED)) & (change_date <= as_of_date)
        )
        .groupBy("txn_id")
        .agg(
            F.min_by(change_date, "change_id").alias("ended_on"),
            F.min_by(~is_delete(), "change_id").alias("won"),
        )
    )
    days_open = F.greatest(
        F.datediff(F.coalesce("ended_on", as_of_date), "start.date"), F.lit(0)
    )
    week = (F.floor(days_open / 7) + 1).cast("int").alias("week")
    return opened.join(resolved, "txn_id", "left").select(
        "txn_id", "start.rep_id", week, "won"
    )


def compute_resolution_curve(deals: DataFrame, reps: DataFrame) -> DataFrame:
    """Compute the shares of deals won, lost and still open by the end of each week, per tier.

    Recent deals are right-censored, so raw proportions would understate both outcomes. The
    Aalen-Johansen estimator counts a deal only for the weeks in which it was observed; the three
    shares sum to 1. A rep with several tiers is assigned the first in alphabetical order.
    """
    tiers = reps.groupBy("rep_id").agg(F.min("tier").alias("tier"))
    counts = {
        "deals": F.count("*"),
        "won": F.count_if("won"),
        "lost": F.count_if(~F.col("won")),
    }
    weekly_counts = (
        deals.groupBy("rep_id", "week")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(tiers, "rep_id", "left")
        .groupBy("tier", "week")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    tier_window = Window.partitionBy("tier").orderBy("week")
    tier_window_desc = Window.partitionBy("tier").orderBy(F.desc("week"))
    at_risk = F.col("at_risk")
    survival_rate = (at_risk - F.col("won") - F.col("lost")) / at_risk

    def compute_cumulative_incidence(outcome: str) -> Column:
        weekly_incidence = F.col("open_before") * F.col(outcome) / at_risk
        return F.sum(weekly_incidence).over(tier_window).alias(f"{outcome}_share")

    return (
        weekly_counts.withColumn("at_risk", F.sum("deals").over(tier_window_desc))
        .withColumn("open_share", F.product(survival_rate).over(tier_window))
        .withColumn("open_before", F.lag("open_share", default=1.0).over(tier_window))
        .select(
            "tier",
            "week",
            "at_risk",
            "won",
            "lost",
            compute_cumulative_incidence("won"),
            compute_cumulative_incidence("lost"),
            "open_share",
        )
    )


def deal_resolution_curve(
    spark: SparkSession, data_dir: str, as_of: str = "2024-12-31"
) -> DataFrame:
    """Return the cumulative shares of pending deals won and lost, by tier and deal age in weeks."""
    input_names = ("sales_transactions", "txn_changes", "sales_reps")
    transactions, changes, reps = read_inputs(spark, data_dir, *input_names)
    return compute_resolution_curve(
        compute_deal_durations(transactions, changes, as_of), reps
    )
