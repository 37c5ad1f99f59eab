"""Tests that CDC merges and incremental Gold refreshes are correct regardless of batching."""

import re

import pytest
from pyspark.sql import functions as F

from earnmark.history.deals import Merge, merge_changes
from earnmark.history.gold import rebuild_gold, refresh_gold
from earnmark.history.reps import reps_upsert
from earnmark.lake.layout import Lake
from earnmark.lake.tables import Table
from earnmark.lake.upserts import BUCKET_BYTES_CONF
from earnmark.operators.changes import apply_changes
from earnmark.operators.totals import GOLD_KEYS, compute_gold_totals, with_gold_ratios
from earnmark.schemas import CHANGES, TRANSACTIONS
from earnmark.sources.datasets import read_input, read_sales_tables
from tests.support import (
    LARGE_SCALE_SETTINGS,
    make_change,
    get_file_mtimes,
    create_df,
    get_physical_plan,
    rep,
    rows_of,
    sale,
    create_sales_dfs,
    create_session,
)


@pytest.fixture
def masters(spark, lake):
    sales = [
        sale("T1"),
        sale("T1"),
        sale("T2", "R2"),
        sale("T3", "R3"),
        sale(None, amount=None),
    ]
    transactions, *dimension_dfs = create_sales_dfs(
        spark, sales, [rep("R1"), rep("R2"), rep("R3")]
    )
    lake.bronze.transactions.replace(transactions)
    return dimension_dfs


def merge(lake, *changes) -> int:
    return merge_changes(create_df(lake.spark, changes, CHANGES), lake)


def test_out_of_order_update_does_not_restore_deleted_deal(lake, masters):
    assert (
        merge(
            lake,
            make_change(5, "delete"),
            make_change(5, "delete"),
            make_change(6, "update", "new"),
        )
        == 2
    )
    assert merge(lake, make_change(4, "update"), make_change(6, "update", "new")) == 0
    assert rows_of(lake.bronze.transactions.read(), "txn_id") == [
        ("T2",),
        ("T3",),
        ("new",),
        (None,),
    ]


def test_failed_merge_leaves_table_unchanged(spark, lake, masters):
    original_rows = rows_of(lake.bronze.transactions.read())
    failing_changes = create_df(spark, [make_change(1, "update")], CHANGES).withColumn(
        "status", F.raise_error("lost")
    )
    with pytest.raises(Exception, match="lost"):
        merge_changes(
            failing_changes.withColumn("status", F.col("status").cast("string")), lake
        )
    assert rows_of(lake.bronze.transactions.read()) == original_rows


def test_retry_recovers_merge_that_failed_before_writing_tombstones(
    lake, masters, monkeypatch
):
    merge(lake, make_change(1, "update", "T2"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "append", lambda *args: 1 / 0)
        merge(lake, make_change(5, "delete"))
    assert [
        merge(lake, make_change(5, "delete")),
        merge(lake, make_change(4, "update")),
    ] == [1, 0]


def test_merge_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    lake = Lake(
        create_session(spark, LARGE_SCALE_SETTINGS | {BUCKET_BYTES_CONF: "32000"}),
        tmp_path,
    )
    deals_table = lake.bronze.transactions
    deals_table.replace(
        create_df(
            lake.spark,
            [sale(f"T{n}", amount=n / 4) for n in range(16_000)],
            TRANSACTIONS,
        )
    )
    merge(lake, make_change(1, "delete", "T1"))
    original_mtimes = get_file_mtimes(deals_table.location)

    merge_plan = Merge.plan(
        create_df(lake.spark, [make_change(2, "update", "T4001")], CHANGES), lake
    )
    assert all(
        "bucket" in partition_filter
        for partition_filter in re.findall(
            "PartitionFilters: (.*)", get_physical_plan(merge_plan.rows_before())
        )
    )
    assert merge_plan.touched.rows.count() == 2000
    merge_plan.apply()
    rewritten_partitions = {
        path.parent.name
        for path, _ in original_mtimes.items()
        ^ get_file_mtimes(deals_table.location).items()
    }
    assert (
        rewritten_partitions == {"bucket=2"}
        and spark.read.parquet(deals_table.location).count() == 15_999
    )


def test_refresh_writes_only_affected_reps_and_replay_is_noop(spark, lake, masters):
    assert rebuild_gold(*masters, lake) == 3
    batch = create_df(
        spark,
        [
            make_change(1, "update", "T2", rep_id="R4", amount=30.0),
            make_change(2, "delete", "T1"),
        ],
        CHANGES,
    )
    for expected_rows_written in (3, 0):
        assert (
            refresh_gold(batch, *masters, lake)["gold_rows_written"]
            == expected_rows_written
        )
        totals = rows_of(
            spark.read.parquet(lake.gold.location), "rep_id", "total_sales"
        )
        assert totals == [("R1", None), ("R3", 100), ("R4", 30)]


def test_rebuild_applies_dimension_updates_without_deal_changes(lake, masters):
    reps, products = masters
    rebuild_gold(reps, products, lake)
    rebuild_gold(reps.withColumn("tier", F.lit("Mid")), products, lake)
    assert set(rows_of(lake.gold.read(), "tier")) == {("Mid",)}


def test_gold_refresh_with_out_of_order_batches_matches_full_rebuild(
    spark, tmp_path, folders
):
    lake = Lake(create_session(spark, {BUCKET_BYTES_CONF: "4000"}), tmp_path)
    transactions, reps, products = read_sales_tables(lake.spark, folders["awkward"])
    changes = read_input(lake.spark, folders["awkward"], "txn_changes")
    lake.bronze.transactions.replace(transactions)
    refresh_gold(changes.filter("change_id % 3 = 2"), reps, products, lake)
    merge_changes(changes.filter("change_id % 7 = 0"), lake)
    for condition in ("change_id % 5 = 0", "change_id > 150", "change_id <= 200"):
        refresh_gold(changes.filter(condition), reps, products, lake)

    assert lake.gold.manifest().partitioning
    expected_df = with_gold_ratios(
        compute_gold_totals(apply_changes(transactions, changes), reps, products)
    )
    assert rows_of(lake.gold.read(), *expected_df.columns) == rows_of(expected_df)


def test_rep_upsert_is_idempotent(spark, lake, folders):
    first_run_rows = rows_of(
        reps_upsert(spark, folders["awkward"], lake.root), *GOLD_KEYS
    )
    second_run_df = reps_upsert(spark, folders["awkward"], lake.root)
    assert first_run_rows == rows_of(second_run_df, *GOLD_KEYS)
    assert set(rows_of(second_run_df, "action")) == {("kept",), ("unchanged",)}
