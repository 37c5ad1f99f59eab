"""Commission splits among all current and former owners of a reassigned deal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import (
    SALES_TOTAL,
    as_doubles,
    prorate,
    sum_or_zero,
    round_to_cent,
)
from earnmark.operators.changes import is_delete, get_latest_changes
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.joins import lookup, sparse_lookup
from earnmark.operators.totals import compute_rep_totals
from earnmark.scratch import materialize
from earnmark.sources.datasets import read_input, read_sales_tables


def get_deal_owners(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the distinct reps ever assigned to each deal in the change feed."""
    assignments = changes.filter(~is_delete()).select("txn_id", "rep_id")
    changed_ids = assignments.select("txn_id").distinct()
    original_owners = sparse_lookup(
        transactions.select("txn_id", "rep_id"), changed_ids, ["txn_id"], "left_semi"
    )
    return assignments.unionByName(original_owners).dropna().distinct()


def split_commission(
    transactions: DataFrame, changes: DataFrame, reps: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare each rep's split and unsplit commission on closed deals with multiple owners.

    A deal's commission is based on its final state and rounded to the cent. Unsplit, it all goes to
    the final owner. Split, it is divided equally and the rounding remainder goes to the final owner,
    so `difference` sums to exactly 0.
    """
    owners = materialize(get_deal_owners(transactions, changes))
    shared_deals = materialize(
        owners.groupBy("txn_id").count().filter(F.col("count") > 1)
    )
    latest_changes = get_latest_changes(
        lookup(changes, shared_deals.select("txn_id"), ["txn_id"], "left_semi")
    )
    closed_deals = materialize(
        filter_closed_sales(latest_changes.filter(~F.col("is_deleted")))
    )
    deal_commissions = materialize(
        compute_rep_totals(closed_deals, reps, products, ["txn_id"])
        .select(
            "txn_id",
            F.col("rep_id").alias("owner"),
            round_to_cent("total_commission").alias("pot"),
        )
        .dropna()
        .join(shared_deals, "txn_id")
        .withColumn("share", prorate("pot", F.lit(1), "count"))
    )
    is_final_owner = F.col("rep_id") == F.col("owner")
    commission = F.col("pot")
    share = F.col("share")
    final_owner_share = (
        commission - (share * (F.col("count") - 1)).cast(SALES_TOTAL)
    ).cast(SALES_TOTAL)
    return (
        lookup(owners, deal_commissions, ["txn_id"], "inner")
        .groupBy("rep_id")
        .agg(
            F.count("*").alias("shared_deals"),
            sum_or_zero(F.when(is_final_owner, commission)).alias("unsplit_commission"),
            F.sum(F.when(is_final_owner, final_owner_share).otherwise(share)).alias(
                "split_commission"
            ),
        )
        .withColumn(
            "difference", F.col("split_commission") - F.col("unsplit_commission")
        )
    )


def split_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's gain or loss if commission on reassigned deals is split among all their owners."""
    transactions, reps, products = read_sales_tables(spark, data_dir)
    changes = read_input(spark, data_dir, "txn_changes")
    return as_doubles(split_commission(transactions, changes, reps, products))
