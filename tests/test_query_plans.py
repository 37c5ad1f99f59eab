"""Tests for the physical plan properties that jobs need to scale to large, skewed data."""

import re
from datetime import date, datetime

import pytest

from earnmark.analytics.products import top_products_per_rep
from earnmark.analytics.regions import region_leaderboard
from earnmark.audits.cutoff import find_reversals
from earnmark.audits.sampling import audit_sample
from earnmark.history.deals import _get_last_applied_changes
from earnmark.lake.layout import Lake
from earnmark.operators import joins
from earnmark.operators.checks import evaluate, build_silver_checks
from earnmark.operators.enrich import enrich_sales
from earnmark.operators.sizing import BROADCAST_SETTING
from earnmark.operators.totals import compute_gold_totals, sum_sales_per_rep
from earnmark.plans.report import commissions_filtered
from earnmark.plans.transform import build_lake_with_silver
from earnmark.schemas import CHANGES, TRANSACTIONS
from earnmark.sources.datasets import read_sales_tables
from earnmark.streaming.runner import UNTIL_DRAINED, replay, start_change_stream
from tests.support import (
    make_change,
    create_df,
    get_physical_plan,
    product,
    rep,
    rows_of,
    sale,
    create_session,
    write_tables,
)


def test_scan_uses_status_filter_pushdown_and_column_pruning(spark, folders):
    plan = get_physical_plan(
        sum_sales_per_rep(read_sales_tables(spark, folders["small"])[0])
    )
    assert "EqualTo(status,closed)" in plan
    assert "ReadSchema: struct<rep_id:string,amount:double,status:string>" in plan


def test_small_dimensions_are_broadcast_without_shuffling_sales(spark, folders):
    plan = get_physical_plan(enrich_sales(*read_sales_tables(spark, folders["small"])))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_dimensions_use_salted_joins_and_preserve_pushdown(
    spark_at_scale, tmp_path
):
    sales = [sale(f"T{n}", amount=float(n)) for n in range(3000)]
    data_dir = write_tables(
        tmp_path, sales_transactions=sales, sales_reps=[rep()], products=[product()]
    )
    silver_df = enrich_sales(*read_sales_tables(spark_at_scale, data_dir))
    plan = get_physical_plan(silver_df.filter("txn_id = 'T7'"))
    shuffles = re.findall(r"hashpartitioning\((.*)\)", plan)
    assert len(shuffles) == 4 and all("_salt" in keys for keys in shuffles)
    assert (
        "Broadcast" not in plan
        and "EqualTo(status,closed)" in plan
        and "EqualTo(txn_id,T7)" in plan
    )


def test_dimension_joins_share_one_hot_key_scan(spark_at_scale, folders, monkeypatch):
    tables = read_sales_tables(spark_at_scale, folders["small"])
    df_class, take_calls = type(tables[0]), []
    monkeypatch.setattr(
        df_class, "take", lambda df, n: take_calls.append(n) or df.limit(n).collect()
    )
    enrich_sales(*tables)
    assert len(take_calls) == 1


def test_dimensions_above_auto_threshold_are_broadcast_by_measured_size(spark, folders):
    def get_plan(broadcast_limit: int) -> str:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            BROADCAST_SETTING: str(broadcast_limit),
        }
        return get_physical_plan(
            enrich_sales(
                *read_sales_tables(create_session(spark, settings), folders["small"])
            )
        )

    assert "hashpartitioning" not in get_plan(1 << 20)
    assert "Broadcast" not in get_plan(100)


def test_rep_filter_is_pushed_down_to_sales_scan(spark_at_scale, folders):
    plan = get_physical_plan(
        commissions_filtered(spark_at_scale, folders["small"], rep_ids="REP00000002")
    )
    (pushed_filters,) = re.findall(r"PushedFilters: (.*status.*)", plan)
    assert "EqualTo(rep_id,REP00000002)" in pushed_filters


def test_gold_from_sources_scans_sales_once_and_prunes_date_column(
    spark_at_scale, folders
):
    plan = get_physical_plan(
        compute_gold_totals(*read_sales_tables(spark_at_scale, folders["small"]))
    )
    (columns,) = re.findall(r"ReadSchema: struct<(txn_id.*)>", plan)
    assert "date" not in columns


def test_silver_checks_use_one_shared_scan_and_one_txn_id_scan(spark, folders):
    silver_df = build_lake_with_silver(spark, folders["small"]).silver.read()
    scans = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(evaluate(silver_df, build_silver_checks())),
    )
    assert len(scans) == 2 and scans[1] == "txn_id:string"


@pytest.mark.parametrize(
    "query", [top_products_per_rep, region_leaderboard, audit_sample]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, folders, query):
    assert re.search(
        r"(row_number\(\)|rank\(.*\)), \d+, Partial",
        get_physical_plan(query(spark, folders["small"])),
    )


@pytest.fixture
def plain_joins(spark_at_scale, monkeypatch):
    """Return a session with broadcasts disabled, where building a key filter outside Spark's optimizer fails."""
    monkeypatch.delattr(joins, "_place_in_filter")
    return spark_at_scale


def test_find_reversals_joins_without_key_filter(plain_joins):
    sales = create_df(
        plain_joins,
        [sale(txn_id, day=date(2024, 3, 30)) for txn_id in ("T1", "T2")],
        TRANSACTIONS,
    )
    changes = create_df(
        plain_joins, [make_change(1, "delete", at=datetime(2024, 4, 3, 12))], CHANGES
    )
    assert rows_of(find_reversals(sales, changes, 7, 30), "txn_id") == [("T1",)]


def test_get_last_applied_changes_joins_without_key_filter(plain_joins):
    tables = [("T1", 1), ("T2", 2)], [("T1", 3)], [("T1", 4), ("T3", 5)]
    deals, deletions, changes = (
        create_df(plain_joins, rows, "txn_id string, change_id long") for rows in tables
    )
    assert rows_of(_get_last_applied_changes(deals, deletions, changes)) == [("T1", 3)]


def test_duplicate_change_detection_joins_without_key_filter(plain_joins, tmp_path):
    lake = Lake(plain_joins, str(tmp_path))
    captured_rows = []
    changes = create_df(
        plain_joins, [(1, 1), (2, 1), (2, 2), (3, 2)], "change_id long, arrival long"
    )

    def capture_batch(df, batch):
        captured_rows.extend(rows_of(df, "change_id", "is_new"))

    replay(
        changes,
        "arrival",
        lambda stream: start_change_stream(
            stream, "noted", capture_batch, lake, UNTIL_DRAINED
        ),
        2,
    )
    assert captured_rows == [(1, True), (2, True), (2, False), (3, True)]
