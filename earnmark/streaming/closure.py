"""Match newly opened deals to the change that wins or loses them.

An opening is the insert of a pending deal. Its resolution is the deal's next change, by
`change_id`, among the closings and deletes that happened within the deadline after it. Both can
arrive out of order and arbitrarily late, so they are stored in a table and a deal's outcomes are
recomputed whenever a new milestone arrives for it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earnmark.functions.periods import epoch_micros
from earnmark.lake.layout import Lake
from earnmark.lake.tables import Batch
from earnmark.lake.upserts import Touched
from earnmark.operators.changes import is_delete
from earnmark.operators.enrich import CLOSED, PENDING
from earnmark.operators.joins import lookup
from earnmark.operators.ordered import min_before, with_prefix_aggregates
from earnmark.scratch import materialize, materialize_with_metrics
from earnmark.sources.datasets import read_input
from earnmark.streaming.runner import UNTIL_DRAINED, Schedule, replay, start_stream

MILESTONES_TABLE = "silver/deal_milestones"
# One row per opening, including unresolved ones.
OUTCOMES_TABLE = "gold/deal_outcomes"
DEADLINE_HOURS = 720

_MICROS_PER_HOUR = 3_600_000_000
_OPENING_COLUMNS = ("change_id", "txn_id", "rep_id", "changed_at")


def find_milestones(changes: DataFrame) -> DataFrame:
    """Return the changes that open, win or lose a deal, with `kind` and `time` (epoch microseconds)."""
    kind = (
        F.when(is_delete(), "lost")
        .when(F.col("status") == CLOSED, "won")
        .when((F.col("op") == "insert") & (F.col("status") == PENDING), "opened")
    )
    event_time = epoch_micros("changed_at")
    return changes.select(
        *_OPENING_COLUMNS, kind.alias("kind"), event_time.alias("time")
    ).dropna(subset=["kind"])


def resolve_openings(
    milestones: DataFrame, deadline_hours: int = DEADLINE_HOURS
) -> DataFrame:
    """Compute each opening's `outcome`: 'won', 'lost' or 'unresolved'.

    Openings are never joined to resolutions, since one deal may have very many of both. A single
    backward scan gives each opening the next resolution and the earliest time of any later one.
    That is enough unless the source's clock ran backwards; those rare cases fall back to
    `_resolve_out_of_order_openings`.
    """
    deadline_micros = deadline_hours * _MICROS_PER_HOUR
    resolution = F.struct("change_id", "time", "changed_at", "kind")
    is_resolution = F.col("kind") != "opened"
    events = milestones.distinct().withColumn(
        "resolution", F.when(is_resolution, resolution)
    )
    scanned = with_prefix_aggregates(
        events,
        ["txn_id"],
        [F.desc("change_id")],
        answer=min_before(F.col("resolution")),
        earliest=min_before(F.col("resolution.time")),
    )
    due_time = F.col("time") + deadline_micros
    within_deadline = F.coalesce(
        F.col("answer.time").between(F.col("time"), due_time), F.lit(False)
    )
    needs_fallback = ~within_deadline & F.coalesce(
        F.col("earliest") <= due_time, F.lit(False)
    )
    openings, metrics = materialize_with_metrics(
        scanned.filter(F.isnull("resolution")).select(
            *_OPENING_COLUMNS,
            "time",
            F.when(within_deadline, F.col("answer")).alias("answer"),
            needs_fallback.alias("open"),
        ),
        undecided=F.count_if("open"),
    )
    outcomes = openings.filter(~F.col("open")).select(*_OPENING_COLUMNS, "answer")
    if metrics["undecided"]:
        outcomes = outcomes.unionByName(
            _resolve_out_of_order_openings(
                openings.filter("open"), events, deadline_micros
            )
        )
    return outcomes.select(
        "change_id",
        "txn_id",
        "rep_id",
        F.col("changed_at").alias("opened_at"),
        F.coalesce("answer.kind", F.lit("unresolved")).alias("outcome"),
        F.col("answer.changed_at").alias("resolved_at"),
    )


def _resolve_out_of_order_openings(
    openings: DataFrame, events: DataFrame, deadline_micros: int
) -> DataFrame:
    """Resolve openings exactly when event times are out of change order, without a pairwise join.

    Time is split into dyadic intervals (cells) of 1, 2, 4, ... microseconds. An opening's deadline
    window is covered exactly by at most two cells of each size, and a resolution falls in one of
    each size. No time check is needed within a cell, so the backward scan applies again. Each
    opening takes the resolution with the lowest `change_id` across its cells.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(deadline_micros.bit_length()))).alias(
        "level"
    )

    def get_cell_index(event_time: Column) -> Column:
        return F.call_function("shiftright", event_time, F.col("level"))

    start_cell = -get_cell_index(-F.col("time"))
    end_cell = get_cell_index(F.col("time") + deadline_micros + 1)
    boundary_cells = F.array(
        F.when(start_cell % 2 != 0, start_cell), F.when(end_cell % 2 != 0, end_cell - 1)
    )
    opening_cells = (
        openings.select(*_OPENING_COLUMNS, "time", level)
        .filter(start_cell < end_cell)
        .select(
            *_OPENING_COLUMNS,
            "level",
            F.explode(F.array_compact(boundary_cells)).alias("cell"),
        )
    )
    deal_ids = openings.select("txn_id").distinct()
    resolution_cells = (
        lookup(events.dropna(subset=["resolution"]), deal_ids, ["txn_id"], "left_semi")
        .select("*", level)
        .select(
            "txn_id",
            "change_id",
            "resolution",
            "level",
            get_cell_index(F.col("time")).alias("cell"),
        )
    )
    scanned = with_prefix_aggregates(
        opening_cells.unionByName(resolution_cells, allowMissingColumns=True),
        ["txn_id", "level", "cell"],
        [F.desc("change_id")],
        answer=min_before(F.col("resolution")),
    )
    return (
        scanned.filter(F.isnull("resolution"))
        .groupBy(*_OPENING_COLUMNS)
        .agg(F.min("answer").alias("answer"))
    )


def follow_openings(
    changes: DataFrame,
    lake: Lake,
    schedule: Schedule = UNTIL_DRAINED,
    deadline_hours: int = DEADLINE_HOURS,
) -> StreamingQuery:
    """Start a stream that keeps the outcome of every opening up to date.

    Each batch recomputes only the deals it contains, using only the milestones within one deadline
    of its time range. Older files are skipped using Parquet statistics, so the work per batch does
    not grow with the history.
    """
    milestones_table = lake.table(MILESTONES_TABLE)
    outcomes_table = lake.table(OUTCOMES_TABLE)
    deadline_micros = deadline_hours * _MICROS_PER_HOUR

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        milestones_table.append(batch_df, batch)
        min_time, max_time = (
            time or 0 for time in batch_df.agg(F.min("time"), F.max("time")).first()
        )
        milestones_in_range = (
            milestones_table.read()
            .filter(
                F.col("time").between(
                    min_time - deadline_micros, max_time + deadline_micros
                )
            )
            .filter((F.col("kind") != "opened") | (F.col("time") <= max_time))
        )
        affected_milestones = lookup(
            milestones_in_range,
            batch_df.select("txn_id").distinct(),
            ["txn_id"],
            "left_semi",
        )
        outcomes = resolve_openings(affected_milestones, deadline_hours)
        if outcomes_table.exists():
            outcomes = materialize(outcomes)
            upsert_scope = Touched.by(
                outcomes_table, outcomes, "change_id", running_number=True
            )
            upsert_scope.upsert(outcomes.select("change_id"), outcomes, batch)
        else:
            outcomes_table.replace(outcomes, batch)

    return start_stream(
        find_milestones(changes), "deal_outcomes", write_batch, lake, schedule
    )


def stream_deal_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return whether each opened deal was won or lost within 30 days."""
    changes = read_input(spark, data_dir, "txn_changes")
    lake = Lake(spark)
    replay(changes, "received_at", lambda stream: follow_openings(stream, lake))
    return lake.table(OUTCOMES_TABLE).read()
