"""Commission credits and clawbacks caused by changes to deals that were already booked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import as_doubles, sum_or_zero
from earnmark.functions.periods import month_of
from earnmark.lake.layout import Lake
from earnmark.operators.changes import is_delete
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.frames import union_all
from earnmark.operators.joins import sparse_lookup
from earnmark.operators.ordered import previous_row, with_prefix_aggregates
from earnmark.operators.totals import compute_rep_totals
from earnmark.scratch import materialize
from earnmark.sources.datasets import read_input, read_sales_tables

LEDGER = "gold/adjustment_ledger"


def adjustment_ledger(
    transactions: DataFrame, changes: DataFrame, reps: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per change and affected rep, with the exact commission `delta`.

    Each change books the deal's new state and reverses its previous state: the preceding change, or
    the original rows for a deal's first change. A reassignment thus debits one rep and credits another.
    """
    entry_keys = ["change_id", "txn_id", "month"]
    state_columns = ["rep_id", "product_id", "amount", "status"]
    distinct_changes = (
        changes.withColumn("month", month_of(F.col("changed_at").cast("date")))
        .withColumn("status", F.when(~is_delete(), F.col("status")))
        .select(*entry_keys, *state_columns)
        .distinct()
    )
    with_previous = materialize(
        with_prefix_aggregates(
            distinct_changes,
            ["txn_id"],
            ["change_id"],
            before=previous_row(*state_columns),
        )
    )
    first_changes = with_previous.filter(F.col("before").isNull()).select(*entry_keys)
    original_sales = filter_closed_sales(transactions.select("txn_id", *state_columns))
    bookings = filter_closed_sales(with_previous.drop("before"))
    reversals = [
        filter_closed_sales(with_previous.select(*entry_keys, "before.*")),
        sparse_lookup(original_sales, first_changes, ["txn_id"], "inner"),
    ]
    postings = bookings.withColumn("sign", F.lit(1)).unionByName(
        union_all(reversals).withColumn("sign", F.lit(-1))
    )
    return (
        compute_rep_totals(
            materialize(postings), reps, products, entry_keys, weight=F.col("sign")
        )
        .select(*entry_keys, "rep_id", F.col("total_commission").alias("delta"))
        .filter(F.col("delta") != 0)
    )


def monthly_adjustments(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger by rep and month of change into entry count, credits, clawbacks and net."""
    delta = F.col("delta")
    return ledger.groupBy("rep_id", "month").agg(
        F.count("*").alias("adjustments"),
        sum_or_zero(F.when(delta > 0, delta)).alias("credits"),
        sum_or_zero(F.when(delta < 0, delta)).alias("clawbacks"),
        F.sum(delta).alias("net"),
    )


def commission_adjustments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the adjustment ledger and return each rep's monthly credits and clawbacks."""
    transactions, reps, products = read_sales_tables(spark, data_dir)
    changes = read_input(spark, data_dir, "txn_changes")
    ledger = Lake(spark, lake_dir).table(LEDGER)
    ledger.replace(adjustment_ledger(transactions, changes, reps, products))
    return as_doubles(monthly_adjustments(ledger.read()))
