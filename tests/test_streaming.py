"""Tests for streaming jobs with out-of-order data, restarts and redelivered micro-batches."""

import os
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from earnmark.definitions import load_sql_definitions
from earnmark.operators.totals import select_gold_business_columns
from earnmark.schemas import CHANGES, REPS, TRANSACTIONS
from earnmark.sources.csv_export import HEADER, CsvExport
from earnmark.streaming import closure, export, feed, runner, sales
from earnmark.streaming.runner import Schedule, watch_folder
from tests.support import (
    NOON,
    assert_matches_sql,
    make_change,
    create_df,
    rep,
    rows_of,
    sale,
    create_sales_dfs,
    write_rows,
)

# The (atime, mtime) of a file written years before it was moved into the input directory.
OLD_FILE_TIMES = (10**9, 10**9)

DIMENSION_TABLES = ("sales_reps", "products")
# Maps each SQL definition to (job, streaming source table, dimension tables, output reader).
JOBS = {
    "stream_silver_append": (
        sales.append_silver,
        "sales_transactions",
        DIMENSION_TABLES,
        lambda lake: lake.silver.read(),
    ),
    "stream_gold_commissions": (
        sales.maintain_gold,
        "sales_transactions",
        DIMENSION_TABLES,
        lambda lake: select_gold_business_columns(lake.gold.read()),
    ),
    "stream_quota_alerts_core": (
        sales.alert_on_quota,
        "sales_transactions",
        ("sales_reps",),
        lambda lake: lake.table(sales.QUOTA_ALERTS_TABLE).read(),
    ),
    "stream_txn_state": (
        feed.track_deals,
        "txn_changes",
        (),
        lambda lake: lake.table(feed.DEAL_STATE_TABLE).read(),
    ),
    "stream_hourly_postings": (
        feed.count_postings,
        "txn_changes",
        ("sales_reps",),
        lambda lake: lake.table(feed.HOURLY_POSTINGS_TABLE).read(),
    ),
    "stream_feed_monitor": (
        feed.monitor_feed,
        "txn_changes",
        DIMENSION_TABLES,
        lambda lake: lake.table(feed.FEED_HEALTH_TABLE).read(),
    ),
    "stream_deal_closure": (
        closure.follow_openings,
        "txn_changes",
        (),
        lambda lake: lake.table(closure.OUTCOMES_TABLE).read(),
    ),
}


def crash_after_sink_write(monkeypatch, start_query) -> None:
    """Run a streaming query and fail it after the sink write but before Spark commits the micro-batch."""
    original_scope = runner.scratch_scope

    @contextmanager
    def failing_scope():
        with original_scope():
            yield
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(runner, "scratch_scope", failing_scope)
        with pytest.raises(StreamingQueryException, match="power cut"):
            start_query().awaitTermination()


def test_quota_alert_records_running_total_at_triggering_batch(spark, lake, tmp_path):
    input_dir = tmp_path / "inbox"
    reps = create_df(spark, [rep(), rep()], REPS)
    for index, amounts in enumerate([(499.99, -400.0), (0.01,), (1100.0,)]):
        write_rows(
            input_dir / f"{index}.parquet",
            [sale(amount=a) for a in amounts],
            TRANSACTIONS,
        )
        sales.alert_on_quota(
            watch_folder(spark, str(input_dir), TRANSACTIONS), reps, lake
        ).awaitTermination()
    alerts = lake.table(sales.QUOTA_ALERTS_TABLE).read()
    assert rows_of(alerts, "threshold_pct", "booked_at_alert") == [
        (50, 500),
        (100, 1600),
        (150, 1600),
    ]


@pytest.mark.parametrize(
    "query",
    [feed.stream_txn_state, feed.stream_hourly_postings, feed.stream_feed_monitor],
)
def test_reversed_batch_order_gives_same_result(spark, folders, monkeypatch, query):
    original_split = runner.split_by_time
    monkeypatch.setattr(
        runner, "split_by_time", lambda *args: original_split(*args)[::-1]
    )
    result = query(spark, folders["small"]).toArrow()
    assert_matches_sql(result, folders["small"], load_sql_definitions()[query.__name__])


def test_new_checkpoint_raises_until_accepted_then_loads_rows(
    spark, lake, tmp_path, monkeypatch
):
    def run_stream(name: str, schedule: Schedule = Schedule()) -> None:
        monkeypatch.setattr(
            lake, "checkpoint", lambda stream: str(tmp_path / name / "checkpoint")
        )
        stream_df = watch_folder(spark, str(tmp_path / name / "inbox"), TRANSACTIONS)
        sales.append_silver(
            stream_df, *create_sales_dfs(spark, [])[1:], lake, schedule
        ).awaitTermination()

    for name in ("T1", "T2"):
        write_rows(tmp_path / name / "inbox/1.parquet", [sale(name)], TRANSACTIONS)
    run_stream("T1")
    with pytest.raises(StreamingQueryException, match="new checkpoint"):
        run_stream("T2")
    run_stream("T2", Schedule(accept_new_checkpoint=True))
    assert rows_of(spark.read.parquet(lake.silver.location), "txn_id") == [
        ("T1",),
        ("T2",),
    ]


def test_replay_keeps_all_rows_when_delivery_exceeds_max_batch_size(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(
        runner, "watch_folder", partial(watch_folder, max_batch_bytes=1)
    )
    rows = [
        make_change(number, "update", delay=timedelta(days=number))
        for number in range(60)
    ]
    changes = create_df(spark, rows, CHANGES).repartition(4)
    reps = create_df(spark, [rep()], REPS)
    runner.replay(
        changes,
        "received_at",
        partial(feed.count_postings, reps=reps, lake=lake),
        deliveries=2,
    )
    assert rows_of(lake.table(feed.HOURLY_POSTINGS_TABLE).read(), "postings") == [(60,)]


def test_placeholder_arrival_time_is_not_treated_as_late_data(spark, lake):
    rows = [
        make_change(year, "update", at=datetime(year, 1, 1))
        for year in (1900, 1970, 2024)
    ]
    runner.replay(
        create_df(spark, rows, CHANGES),
        "received_at",
        partial(feed.track_deals, lake=lake),
        deliveries=1,
    )
    assert rows_of(lake.table(feed.DEAL_STATE_TABLE).read(), "changes") == [(3,)]


def test_change_stream_deduplicates_redelivered_changes(spark, lake, tmp_path):
    input_dir, captured_rows = tmp_path / "inbox", []
    write_rows(
        input_dir / "1.parquet",
        [make_change(1, "insert")] * 30_000 + [make_change(2, "delete")],
        CHANGES,
    )

    def capture_batch(deduplicated_df, batch) -> None:
        captured_rows.extend(
            rows_of(deduplicated_df, "change_id", "deliveries", "is_new")
        )

    stream_df = watch_folder(spark, str(input_dir), CHANGES)
    runner.start_change_stream(
        stream_df, "noted", capture_batch, lake, Schedule()
    ).awaitTermination()
    assert captured_rows == [(1, 30_000, True), (2, 1, True)]


def test_deal_outcomes_resolve_across_batches_at_deadline_boundaries(
    spark, lake, tmp_path
):
    def get_event_time(hours: int):
        return NOON + timedelta(hours=hours)

    def make_pending_insert(change_id: int, txn_id: str, hours: int):
        return make_change(
            change_id, "insert", txn_id, get_event_time(hours), status="pending"
        )

    input_dir = tmp_path / "inbox"
    batches = [
        [
            make_pending_insert(1, "A", 0),
            make_pending_insert(3, "A", 721),
            make_change(4, "update", "A", get_event_time(1441)),
        ],
        [make_change(6, "update", "B", get_event_time(1440))],
        [
            make_change(2, "delete", "A", get_event_time(720)),
            make_pending_insert(5, "B", 720),
        ],
        [make_change(7, "update", "B", status="pending")],
    ]
    for index, rows in enumerate(batches):
        write_rows(input_dir / f"{index}.parquet", rows, CHANGES)
        closure.follow_openings(
            watch_folder(spark, str(input_dir), CHANGES), lake
        ).awaitTermination()
    outcomes = rows_of(
        lake.table(closure.OUTCOMES_TABLE).read(), "change_id", "outcome"
    )
    assert outcomes == [(1, "lost"), (3, "won"), (5, "won")]


def test_each_export_file_is_loaded_once(spark, lake, tmp_path, monkeypatch):
    # The third line is deliberately malformed.
    csv_text = f"{HEADER}\nT1,R1,P1,2.50,2024-01-15,closed\nT2;R1\n\n"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def start_query():
        return export.ingest_export_files(CsvExport(spark, str(input_dir)), lake)

    Path(input_dir, "monday.csv").write_text(csv_text)
    crash_after_sink_write(monkeypatch, start_query)
    Path(input_dir, "monday again.csv").write_text(csv_text)
    Path(input_dir, "headless.csv").write_text(csv_text.removeprefix(HEADER))
    os.utime(input_dir / "headless.csv", OLD_FILE_TIMES)
    start_query().awaitTermination()

    output_dfs = (
        lake.table(name).read()
        for name in (export.STREAMED_RECORDS_TABLE, export.STREAMED_REJECTS_TABLE)
    )
    assert rows_of(export.summarize_files(*output_dfs)) == [
        ("headless.csv", 0, 2, 0.0),
        ("monday again.csv", 1, 1, 2.5),
        ("monday.csv", 1, 1, 2.5),
    ]
