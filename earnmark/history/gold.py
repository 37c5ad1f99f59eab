"""Incremental refresh of Gold from the change feed, and diffs between Gold versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import as_doubles, sum_or_zero
from earnmark.history.deals import Merge
from earnmark.lake.layout import Lake
from earnmark.lake.tables import Batch
from earnmark.lake.upserts import Touched
from earnmark.operators.changes import apply_changes, split_by_time
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.frames import union_all
from earnmark.operators.joins import join_on
from earnmark.operators.sizing import repartition_for_parallelism
from earnmark.operators.totals import (
    GOLD_KEYS,
    MEASURES,
    REP_ATTRIBUTES,
    merge_totals,
    compute_gold_totals,
    select_gold_business_columns,
    compute_rep_totals,
    with_gold_ratios,
)
from earnmark.scratch import materialize, materialize_with_metrics, scratch_scope
from earnmark.sources.datasets import read_input, read_sales_tables


@scratch_scope()
def refresh_gold(
    changes: DataFrame, reps: DataFrame, products: DataFrame, lake: Lake
) -> dict[str, int]:
    """Merge changes into Bronze, update Gold, and return counts of deals changed and Gold rows written.

    The old rows of changed deals are subtracted from their reps' totals and the new rows are added;
    no other sales are re-aggregated. Exact decimal arithmetic makes this equal to a full rebuild.

    Gold tracks the Bronze version it reflects and is rebuilt if that is not the pre-merge version,
    for example after a crash or a new extract. The master tables must be the ones that Gold was
    built with; if they change, call `rebuild_gold`.
    """
    deals = lake.bronze.transactions
    merge = Merge.plan(changes, lake)
    if lake.gold.progress(deals.name) != deals.version():
        merge.apply()
        return {
            "deals_moved": merge.moved,
            "gold_rows_written": rebuild_gold(reps, products, lake),
        }

    signed_rows = ((merge.rows_before(), -1), (merge.rows_after(), 1))
    sales_deltas = materialize(
        union_all(
            filter_closed_sales(df).withColumn("sign", F.lit(sign))
            for df, sign in signed_rows
        )
    )
    merge.apply()
    rows_written = add_to_gold(
        sales_deltas,
        reps,
        products,
        lake,
        Batch(deals.name, deals.version()),
        F.col("sign"),
    )
    return {"deals_moved": merge.moved, "gold_rows_written": rows_written}


def add_to_gold(
    sales: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    lake: Lake,
    batch: Batch,
    weight: Column | None = None,
) -> int:
    """Idempotently add a batch of closed sales to the rep totals and return the number of rows affected.

    Only the Gold buckets that contain these reps are read and written.
    """
    if lake.gold.holds(batch):
        return 0
    batch_totals = compute_rep_totals(
        sales, reps, products, REP_ATTRIBUTES, weight
    ).select(*GOLD_KEYS, *MEASURES)
    if not lake.gold.exists():
        return lake.gold.replace(with_gold_ratios(batch_totals), batch)
    batch_totals, metrics = materialize_with_metrics(batch_totals, rows=F.count("*"))
    affected = Touched.by(lake.gold, batch_totals, "rep_id")
    rep_ids = batch_totals.select("rep_id")
    updated_totals = merge_totals(
        batch_totals.unionByName(
            affected.rows_of(rep_ids).select(*batch_totals.columns)
        )
    )
    affected.upsert(
        rep_ids, with_gold_ratios(updated_totals.filter(F.col("sale_rows") != 0)), batch
    )
    return metrics["rows"]


def rebuild_gold(reps: DataFrame, products: DataFrame, lake: Lake) -> int:
    """Rebuild Gold from all Bronze transactions, as the baseline for incremental refreshes."""
    deals = lake.bronze.transactions
    version = deals.version()
    totals = compute_gold_totals(deals.read(version), reps, products)
    return lake.gold.replace(with_gold_ratios(totals), Batch(deals.name, version))


def compare_gold(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the reps that were 'added' or 'removed' between two Gold tables, or whose totals 'changed'."""
    old_totals, new_totals = (
        gold.groupBy("rep_id").agg(
            sum_or_zero("total_sales").alias(f"{prefix}_sales"),
            sum_or_zero("total_commission").alias(f"{prefix}_commission"),
        )
        for prefix, gold in (("old", old), ("new", new))
    )
    sales_changed = F.col("old_sales") != F.col("new_sales")
    commission_changed = F.col("old_commission") != F.col("new_commission")
    change_type = (
        F.when(F.col("old_sales").isNull(), "added")
        .when(F.col("new_sales").isNull(), "removed")
        .when(sales_changed | commission_changed, "changed")
    )
    measure_columns = ("old_sales", "new_sales", "old_commission", "new_commission")
    return (
        join_on(old_totals, new_totals, ["rep_id"], "full", nulls_match=True)
        .select("rep_id", change_type.alias("difference"), *measure_columns)
        .filter(F.col("difference").isNotNull())
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Build Gold, refresh it incrementally with each batch of the change feed, and return it."""
    transactions, reps, products = read_sales_tables(spark, data_dir)
    changes = read_input(spark, data_dir, "txn_changes")
    lake = Lake(spark, lake_dir)
    lake.bronze.transactions.replace(repartition_for_parallelism(transactions))
    rebuild_gold(reps, products, lake)
    for batch in split_by_time(changes, "received_at", batches):
        refresh_gold(batch, reps, products, lake)
    return select_gold_business_columns(lake.gold.read())


def gold_version_diff(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish Gold before and after applying the change feed, and return the reps whose totals differ."""
    transactions, reps, products = read_sales_tables(spark, data_dir)
    changes = read_input(spark, data_dir, "txn_changes")
    gold = Lake(spark, lake_dir).gold
    for deals in (transactions, apply_changes(transactions, changes)):
        gold.replace(with_gold_ratios(compute_gold_totals(deals, reps, products)))
    return as_doubles(compare_gold(gold.read(gold.version() - 1), gold.read()))
