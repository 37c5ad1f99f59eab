"""Tests that the merge and the Gold refresh share one Bronze lookup when a batch is too large to broadcast."""

import pytest

from earnmark.history.deals import Merge
from earnmark.history.gold import rebuild_gold, refresh_gold
from earnmark.lake.layout import Lake
from earnmark.lake.tables import Table
from earnmark.operators import joins
from earnmark.schemas import CHANGES, TRANSACTIONS
from tests.support import (
    make_change,
    create_df,
    get_physical_plan,
    rows_of,
    sale,
    create_sales_dfs,
)


@pytest.fixture
def lake(spark_at_scale, tmp_path) -> Lake:
    return Lake(spark_at_scale, str(tmp_path))


@pytest.fixture
def refresh(lake):
    # Synthetic deals with null and duplicate IDs.
    sales = [
        sale("T1"),
        sale("T1"),
        sale("T2", None),
        sale("T3"),
        sale("T3"),
        sale(None, amount=7.0),
    ]
    transactions, *dimensions = create_sales_dfs(lake.spark, sales)
    lake.bronze.transactions.replace(transactions)
    rebuild_gold(*dimensions, lake)
    return lambda *changes: refresh_gold(
        create_df(lake.spark, changes, CHANGES), *dimensions, lake
    )["deals_moved"]


def test_refresh_scans_bronze_once_for_lookup_and_once_for_rewrite(
    lake, refresh, stored_steps, monkeypatch
):
    sample_plans = []
    write_plans = []
    original_hot_key_hashes = joins.hot_key_hashes
    original_stage = Table._stage

    def spy_hot_key_hashes(df, *key_sets):
        sample_plans.append(get_physical_plan(df))
        return original_hot_key_hashes(df, *key_sets)

    def spy_stage(table, df, manifest):
        write_plans.append(get_physical_plan(df))
        return original_stage(table, df, manifest)

    def count_bronze_scans(plans) -> int:
        return sum(plan.count(lake.bronze.transactions.location) for plan in plans)

    monkeypatch.setattr(joins, "hot_key_hashes", spy_hot_key_hashes)
    monkeypatch.setattr(Table, "_stage", spy_stage)
    refresh(make_change(1, "delete", "T1"))
    assert (
        count_bronze_scans(step.plan for step in stored_steps),
        count_bronze_scans(write_plans),
    ) == (1, 1)
    refresh(make_change(2, "update", "T2"))
    assert sample_plans and count_bronze_scans(sample_plans) == 0


def test_refresh_handles_null_ids_duplicates_and_empty_batches(lake, refresh):
    batch = [make_change(2, "update", "T1", rep_id=None, amount=5.0)] * 2 + [
        make_change(3, "delete", "T2")
    ]
    assert [
        refresh(),
        refresh(*batch),
        refresh(*batch, make_change(1, "update", "T2")),
    ] == [0, 2, 0]
    assert rows_of(lake.bronze.transactions.read(), "txn_id") == [
        ("T1",),
        ("T3",),
        ("T3",),
        (None,),
    ]
    assert rows_of(lake.gold.read(), "rep_id", "total_sales", "num_transactions") == [
        ("R1", 207, 2),
        (None, 5, 1),
    ]


def test_merge_salts_skewed_txn_id(lake):
    sales = [sale("T1" if n % 5 == 0 else f"N{n}") for n in range(10_000)]
    lake.bronze.transactions.replace(create_df(lake.spark, sales, TRANSACTIONS))
    merge = Merge.plan(
        create_df(lake.spark, [make_change(1, "delete", "T1")], CHANGES), lake
    )
    assert (
        "_salt" in get_physical_plan(merge.rows_before())
        and merge.rows_before().count() == 2000
    )
    merge.apply()
    assert lake.bronze.transactions.read().count() == 8000
