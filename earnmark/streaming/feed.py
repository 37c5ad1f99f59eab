"""Streaming jobs on the change feed: deal state, hourly postings and feed health metrics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earnmark.functions.money import SALES_TOTAL, as_doubles, sum_or_zero
from earnmark.functions.periods import hour_of
from earnmark.lake.layout import Lake
from earnmark.lake.tables import Batch, Table
from earnmark.lake.upserts import Touched
from earnmark.operators.changes import DEAL_FIELDS, is_delete
from earnmark.operators.checks import MAX_AMOUNT
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.joins import join_master_tables
from earnmark.sources.datasets import read_input, read_inputs
from earnmark.streaming.runner import (
    UNTIL_DRAINED,
    Schedule,
    replay,
    start_change_stream,
)

DEAL_STATE_TABLE = "silver/deal_state"
HOURLY_POSTINGS_TABLE = "gold/hourly_postings"
FEED_HEALTH_TABLE = "ops/feed_health"


def track_deals(
    changes: DataFrame, lake: Lake, schedule: Schedule = UNTIL_DRAINED
) -> StreamingQuery:
    """Maintain each deal's latest change, by `change_id`, and its count of distinct changes."""
    table = lake.table(DEAL_STATE_TABLE)
    fields = [F.when(~is_delete(), F.col(name)).alias(name) for name in DEAL_FIELDS]

    def merge_deal_states(states: DataFrame) -> DataFrame:
        latest = F.max(F.struct(*states.drop("txn_id", "changes").columns)).alias(
            "newest"
        )
        deals = states.groupBy("txn_id").agg(latest, F.sum("changes").alias("changes"))
        return deals.select("txn_id", "newest.*", "changes")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_states = batch_df.filter("is_new").select(
            "txn_id",
            "change_id",
            "changed_at",
            is_delete().alias("is_deleted"),
            *fields,
            F.lit(1).alias("changes"),
        )
        if not table.exists():
            table.replace(merge_deal_states(new_states), batch)
        elif not table.holds(batch):
            deal_ids = batch_df.select("txn_id").distinct()
            upsert_scope = Touched.by(table, batch_df, "txn_id", running_number=True)
            upsert_scope.upsert(
                deal_ids,
                merge_deal_states(
                    new_states.unionByName(upsert_scope.rows_of(deal_ids))
                ),
                batch,
            )

    return start_change_stream(changes, "deal_state", write_batch, lake, schedule)


def _merge_batch_aggregates(
    table: Table,
    aggregates: DataFrame,
    keys: Sequence[str],
    merge_column: Callable[[str], Column],
    batch: Batch,
) -> None:
    """Merge a batch's aggregates into an hourly or daily table that is small enough to overwrite.

    Totals are stored in the table instead of in streaming state, so no window ever has to close.
    """
    if table.holds(batch):
        return
    combined = aggregates.unionByName(table.read()) if table.exists() else aggregates
    merge_exprs = [
        merge_column(field.name).cast(field.dataType).alias(field.name)
        for field in aggregates.schema
        if field.name not in keys
    ]
    table.replace(combined.groupBy(*keys).agg(*merge_exprs), batch)


def count_postings(
    changes: DataFrame, reps: DataFrame, lake: Lake, schedule: Schedule = UNTIL_DRAINED
) -> StreamingQuery:
    """Count and sum the changes that leave a deal closed, per hour and region.

    Changes are assigned to hours by event time, even if they arrive weeks late.
    """
    postings = filter_closed_sales(changes.filter(~is_delete())).select(
        "change_id", hour_of("changed_at").alias("hour_start"), "rep_id", "amount"
    )
    regions = reps.groupBy("rep_id").agg(F.min("region").alias("region"))
    keys = ["hour_start", "region"]

    def merge_column(name: str) -> Column:
        return F.max(name) if name == "largest_amount" else F.sum(name)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        aggregates = (
            join_master_tables(batch_df.filter("is_new"), rep_id=regions)
            .groupBy(*keys)
            .agg(
                F.count("*").alias("postings"),
                F.sum("amount").cast(SALES_TOTAL).alias("posted_amount"),
                F.max("amount").alias("largest_amount"),
            )
        )
        _merge_batch_aggregates(
            lake.table(HOURLY_POSTINGS_TABLE), aggregates, keys, merge_column, batch
        )

    return start_change_stream(postings, "hourly_postings", write_batch, lake, schedule)


def monitor_feed(
    changes: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    lake: Lake,
    schedule: Schedule = UNTIL_DRAINED,
) -> StreamingQuery:
    """Count deliveries, distinct changes and their data quality issues per arrival date.

    A change is `late` if it arrived over an hour after its event time. Changes other than deletes
    can also count as `incomplete`, `unknown_rep`, `unknown_product` or `out_of_range`.
    """
    key_lookups = {
        key: master.select(key, F.lit(True).alias(f"known_{key}")).distinct()
        for key, master in (("rep_id", reps), ("product_id", products))
    }

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        violations = {
            "incomplete": F.isnull("rep_id")
            | F.isnull("product_id")
            | F.isnull("amount"),
            "unknown_rep": F.isnotnull("rep_id") & F.isnull("known_rep_id"),
            "unknown_product": F.isnotnull("product_id") & F.isnull("known_product_id"),
            "out_of_range": ~F.col("amount").between(0, MAX_AMOUNT),
        }
        is_late = F.col("received_at") > F.col("changed_at") + F.expr("INTERVAL 1 HOUR")
        is_new = F.col("is_new")
        aggregates = (
            join_master_tables(batch_df, **key_lookups)
            .groupBy(F.col("received_at").cast("date").alias("received_on"))
            .agg(
                F.sum("deliveries").alias("deliveries"),
                F.count_if(is_new).alias("changes"),
                F.count_if(is_new & is_late).alias("late"),
                *(
                    F.count_if(is_new & ~is_delete() & condition).alias(name)
                    for name, condition in violations.items()
                ),
            )
        )
        _merge_batch_aggregates(
            lake.table(FEED_HEALTH_TABLE),
            aggregates,
            ["received_on"],
            sum_or_zero,
            batch,
        )

    return start_change_stream(changes, "feed_health", write_batch, lake, schedule)


def stream_txn_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return each deal's final state."""
    changes = read_input(spark, data_dir, "txn_changes")
    lake = Lake(spark)
    replay(changes, "received_at", lambda stream: track_deals(stream, lake))
    return lake.table(DEAL_STATE_TABLE).read()


def stream_hourly_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return the closed-deal postings per hour and region."""
    changes, reps = read_inputs(spark, data_dir, "txn_changes", "sales_reps")
    lake = Lake(spark)
    replay(changes, "received_at", lambda stream: count_postings(stream, reps, lake))
    return as_doubles(lake.table(HOURLY_POSTINGS_TABLE).read())


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return daily counts of duplicate, late and invalid changes."""
    changes, reps, products = read_inputs(
        spark, data_dir, "txn_changes", "sales_reps", "products"
    )
    lake = Lake(spark)
    replay(
        changes,
        "received_at",
        lambda stream: monitor_feed(stream, reps, products, lake),
    )
    return lake.table(FEED_HEALTH_TABLE).read()
