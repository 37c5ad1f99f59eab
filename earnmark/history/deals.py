"""Incremental merge of the change feed into the Bronze transactions, avoiding a full reload.

Each merged deal stores the `change_id` that wrote it. Deletes are recorded as tombstones in a
separate table, so a late-arriving older change cannot restore a deleted deal. Loading a new extract
resets this state.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.lake.layout import Lake
from earnmark.lake.upserts import Touched
from earnmark.operators.changes import get_latest_changes, split_by_time
from earnmark.operators.joins import lookup
from earnmark.operators.sizing import repartition_for_parallelism, bounded_task_size
from earnmark.scratch import materialize_with_metrics, scratch_scope
from earnmark.sources.datasets import read_inputs

DELETED_DEALS = "bronze/deleted_deals"

_CHANGE_KEY = ("txn_id", "change_id")


@dataclass(frozen=True)
class Merge:
    """A planned merge of one batch of changes.

    `winners` holds each deal's latest change if it is newer than the stored state, and `moved` is
    the number of those deals.
    """

    lake: Lake
    touched: Touched
    winners: DataFrame
    moved: int

    @classmethod
    def plan(cls, changes: DataFrame, lake: Lake) -> "Merge":
        """Plan the merge by comparing a batch with the changes already applied in its id ranges."""
        affected = Touched.by(
            lake.bronze.transactions, changes, "txn_id", running_number=True
        )
        latest_changes = get_latest_changes(changes)
        if "change_id" in affected.rows.columns:
            last_applied = _get_last_applied_changes(
                affected.rows, lake.table(DELETED_DEALS).read(), changes
            )
            is_newer = F.col("standing_id").isNull() | (
                F.col("change_id") > F.col("standing_id")
            )
            latest_changes = (
                latest_changes.join(last_applied, "txn_id", "left")
                .filter(is_newer)
                .drop("standing_id")
            )
        # Limit the task size, because each task sorts all of its changes to find the latest.
        with bounded_task_size(changes):
            latest_changes, metrics = materialize_with_metrics(
                latest_changes, moved=F.count("*")
            )
        changed_count = metrics["moved"]
        return cls(
            lake,
            affected.sifted_by(latest_changes.select("txn_id"), changed_count),
            latest_changes,
            changed_count,
        )

    def rows_before(self) -> DataFrame:
        """Return the rows that the merge replaces or deletes. They are readable only until it is applied."""
        return self.touched.rows_of(self.winners.select("txn_id"))

    def rows_after(self) -> DataFrame:
        """Return the rows that the merge upserts."""
        return self.winners.filter(~F.col("is_deleted")).drop("is_deleted")

    def apply(self) -> None:
        """Upsert the deals and write the tombstones. If only one write succeeds, merge the batch again."""
        tombstone_table = self.lake.table(DELETED_DEALS)
        tombstones = self.winners.filter("is_deleted").select(*_CHANGE_KEY)
        if "change_id" not in self.touched.rows.columns:
            tombstone_table.replace(tombstones)
            self.touched.upsert(self.winners.select("txn_id"), self.rows_after())
        elif self.moved:
            self.touched.upsert(self.winners.select("txn_id"), self.rows_after())
            tombstone_table.append(tombstones)


def _get_last_applied_changes(
    deals: DataFrame, tombstones: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the id of the last change that wrote or deleted each deal in the batch."""
    applied = (
        deals.filter(F.col("change_id").isNotNull())
        .select(*_CHANGE_KEY)
        .union(tombstones)
    )
    # A merged deal has one row, so only the tombstones can repeat a join key and cause skew.
    matched = lookup(
        applied,
        changes.select("txn_id").distinct(),
        ["txn_id"],
        "left_semi",
        skew_from=tombstones,
    )
    return matched.groupBy("txn_id").agg(F.max("change_id").alias("standing_id"))


@scratch_scope()
def merge_changes(changes: DataFrame, lake: Lake) -> int:
    """Merge a batch of changes and return the number of deals changed.

    A change is applied only if it is newer than the one stored for its deal, so batches may
    overlap, be replayed or arrive out of order.
    """
    merge = Merge.plan(changes, lake)
    merge.apply()
    return merge.moved


def txn_changes_merge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Load the transactions, merge the change feed in batches by arrival time, and return the table."""
    transactions, changes = read_inputs(
        spark, data_dir, "sales_transactions", "txn_changes"
    )
    lake = Lake(spark, lake_dir)
    lake.bronze.transactions.replace(repartition_for_parallelism(transactions))
    for batch in split_by_time(changes, "received_at", batches):
        merge_changes(batch, lake)
    return lake.bronze.transactions.read()
