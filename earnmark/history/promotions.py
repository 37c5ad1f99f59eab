"""Comparison of rep sales before and after a tier change."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import SALES_TOTAL, as_doubles, or_zero, ratio
from earnmark.functions.text import normalize_text
from earnmark.history.reps import get_latest_daily_revisions
from earnmark.operators.checks import TIERS
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.frames import union_all
from earnmark.sources.datasets import read_inputs


def find_tier_changes(revisions: DataFrame) -> DataFrame:
    """Return each `date` on which a rep changed from `old_tier` to a different `new_tier`.

    Tier matching ignores case and surrounding whitespace. Revisions with an unknown tier are skipped.
    """
    rep_window = Window.partitionBy("rep_id").orderBy("effective_date")
    return (
        get_latest_daily_revisions(
            revisions.select("revision_id", "rep_id", "tier", "effective_date")
        )
        .withColumn(
            "tier",
            F.coalesce(
                *(
                    F.when(normalize_text("tier") == tier.upper(), tier)
                    for tier in TIERS
                )
            ),
        )
        .dropna(subset=["tier"])
        .select(
            "rep_id",
            F.col("effective_date").alias("date"),
            F.lag("tier").over(rep_window).alias("old_tier"),
            F.col("tier").alias("new_tier"),
        )
        .filter(F.col("old_tier") != F.col("new_tier"))
    )


def add_sales_before_after(
    tier_changes: DataFrame, transactions: DataFrame, days: int
) -> DataFrame:
    """Add the rep's closed sales for the `days` before each tier change and the `days` starting on it.

    Avoids a range join by unioning the tier changes with daily totals and summing over a per-rep window.
    """
    daily_sales = (
        filter_closed_sales(transactions)
        .dropna(subset=["rep_id", "date"])
        .groupBy("rep_id", "date")
        .agg(F.sum("amount").alias("sales"))
    )
    rep_window = Window.partitionBy("rep_id").orderBy("day")

    def sum_sales_between(start_offset: int, end_offset: int) -> Column:
        return or_zero(
            F.sum("sales").over(rep_window.rangeBetween(start_offset, end_offset))
        ).cast(SALES_TOTAL)

    window_sums = {
        "sales_before": sum_sales_between(-days, -1),
        "sales_after": sum_sales_between(0, days - 1),
    }
    return (
        union_all([daily_sales, tier_changes])
        .withColumn("day", F.unix_date("date"))
        .withColumns(window_sums)
        .filter(F.col("new_tier").isNotNull())
        .select(*tier_changes.columns, *window_sums)
    )


def summarize_tier_changes(tier_changes: DataFrame) -> DataFrame:
    """Return the number of changes, how many saw higher sales, and the sales `growth` per tier pair."""
    sales_before = F.col("sales_before")
    sales_after = F.col("sales_after")
    return (
        tier_changes.groupBy("old_tier", "new_tier")
        .agg(
            F.count("*").alias("moves"),
            F.count_if(sales_after > sales_before).alias("improved"),
            F.sum(sales_before).alias("sales_before"),
            F.sum(sales_after).alias("sales_after"),
        )
        .withColumn(
            "growth",
            F.when(sales_before > 0, ratio(sales_after - sales_before, sales_before)),
        )
    )


def tier_change_effects(
    spark: SparkSession,
    data_dir: str,
    days: int = 90,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Compare sales before and after promotions and demotions, per tier pair.

    Only tier changes whose before and after periods lie fully between `first_day` and `last_day` are
    included. These default to the dates of the first and last closed sale.
    """
    transactions, revisions = read_inputs(
        spark, data_dir, "sales_transactions", "rep_revisions"
    )
    start_date, end_date = (
        (
            F.lit(bound)
            if bound
            else filter_closed_sales(transactions).agg(agg_func("date")).scalar()
        )
        for bound, agg_func in ((first_day, F.min), (last_day, F.max))
    )
    tier_changes = find_tier_changes(revisions).filter(
        (F.date_sub("date", days) >= start_date)
        & (F.date_add("date", days - 1) <= end_date)
    )
    return as_doubles(
        summarize_tier_changes(add_sales_before_after(tier_changes, transactions, days))
    )
