"""Detect sales that counted toward a quarter and were reversed after quarter end."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import as_doubles
from earnmark.functions.periods import quarter_of
from earnmark.operators.changes import is_delete, reverses_sale
from earnmark.operators.enrich import filter_closed_sales, with_decimal_amount
from earnmark.operators.joins import lookup
from earnmark.scratch import materialize
from earnmark.sources.datasets import read_inputs

_DEAL_AND_QUARTER = ["txn_id", "quarter"]
_SALE_COLUMNS = ("rep_id", "product_id", "amount", "date")


def find_reversals(
    transactions: DataFrame, changes: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    """Find deals closed in the cut-off period, still closed at quarter end, and reversed soon after.

    The cut-off period is the quarter's last `days_before` days. A deal qualifies if it has a closed
    row dated in that period, or if a change in that period closed it and it was not already closed.
    `reversal` is 'cancelled' or 'reopened', based on the first reversing change within `days_after`
    days of quarter end.
    """
    reversals = materialize(
        _find_post_quarter_reversals(changes, days_before, days_after)
    )
    booked_sales = materialize(
        lookup(
            filter_closed_sales(transactions),
            reversals.select(*_DEAL_AND_QUARTER, "undoing"),
            ["txn_id"],
            "inner",
        )
        .withColumn("days_ahead", F.datediff("quarter", "date"))
        .filter(F.coalesce("days_ahead", F.lit(1)) > 0)
    )
    in_cutoff_period = F.col("days_ahead") <= days_before
    booking_counts = booked_sales.groupBy(_DEAL_AND_QUARTER).agg(
        F.count_if(in_cutoff_period).alias("late_rows")
    )
    was_closed = F.coalesce("closed_earlier", F.col("late_rows").isNotNull())
    closed_in_feed = (
        reversals.filter(F.col("closing").isNotNull())
        .join(booking_counts, _DEAL_AND_QUARTER, "left")
        .filter(~was_closed & (F.coalesce("late_rows", F.lit(0)) == 0))
        .select("txn_id", *(f"closing.{name}" for name in _SALE_COLUMNS), "undoing.*")
    )
    return (
        booked_sales.filter(in_cutoff_period)
        .select("txn_id", *_SALE_COLUMNS, "undoing.*")
        .union(closed_in_feed)
    )


def _find_post_quarter_reversals(
    changes: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    """Find each deal's first reversal (`undoing`) in the first `days_after` days of a `quarter`.

    Deals that the change feed shows as already reversed at quarter start are excluded. `closing` is
    the first change that left the deal closed in the preceding cut-off period, and `closed_earlier`
    is its state in the feed before that period. Changes are pre-aggregated to one row per deal and
    quarter to avoid skew from frequently updated deals.
    """

    def struct_if(condition: Column, *fields: Column | str) -> Column:
        return F.when(condition, F.struct("change_id", *fields))

    is_closed = (~reverses_sale()).alias("closed")
    reversal = F.when(is_delete(), "cancelled").otherwise("reopened").alias("reversal")
    in_reversal_period = F.datediff("date", "quarter") < days_after
    in_cutoff_period = F.datediff(F.add_months("quarter", 3), "date") <= days_before
    quarterly_states = (
        with_decimal_amount(changes)
        .withColumn("date", F.col("changed_at").cast("date"))
        .withColumn("quarter", quarter_of("date"))
        .groupBy(_DEAL_AND_QUARTER)
        .agg(
            F.max(F.struct("change_id", is_closed)).alias("at_end"),
            F.max(struct_if(~in_cutoff_period, is_closed)).alias("ahead_of_end"),
            F.min(struct_if(in_cutoff_period & ~reverses_sale(), *_SALE_COLUMNS)).alias(
                "closing"
            ),
            F.min(
                struct_if(
                    in_reversal_period & reverses_sale(),
                    F.col("date").alias("undone_on"),
                    reversal,
                )
            ).alias("undoing"),
        )
    )
    deal_window = Window.partitionBy("txn_id").orderBy("quarter")
    is_consecutive_quarter = F.lag("quarter").over(deal_window) == F.add_months(
        "quarter", -3
    )
    return (
        quarterly_states.withColumn(
            "at_start",
            F.max("at_end").over(
                deal_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "closed_earlier",
            F.lag(F.greatest("at_start", "ahead_of_end")["closed"]).over(deal_window),
        )
        .withColumn(
            "closing",
            F.when(is_consecutive_quarter, F.lag("closing").over(deal_window)),
        )
        .filter(
            F.col("undoing").isNotNull() & F.coalesce("at_start.closed", F.lit(True))
        )
        .select(*_DEAL_AND_QUARTER, "undoing", "closing", "closed_earlier")
    )


def quarter_end_reversals(
    spark: SparkSession, data_dir: str, days_before: int = 7, days_after: int = 30
) -> DataFrame:
    """Run a cut-off test for sales closed just before quarter end and reversed soon after."""
    tables = read_inputs(spark, data_dir, "sales_transactions", "txn_changes")
    return as_doubles(find_reversals(*tables, days_before, days_after))
