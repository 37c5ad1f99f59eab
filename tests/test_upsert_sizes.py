"""Bucketed writes sort rows within each task, so each task must process only a small fraction of a large table."""

from pathlib import Path

import pyarrow.parquet as pq

from earnmark.history.deals import merge_changes
from earnmark.history.gold import rebuild_gold, refresh_gold
from earnmark.lake.layout import Lake
from earnmark.lake.upserts import BUCKET_BYTES_CONF
from earnmark.operators.sizing import TASK_SETTING
from earnmark.schemas import CHANGES, TRANSACTIONS
from earnmark.scratch import materialize
from tests.support import (
    make_change,
    create_df,
    rows_of,
    sale,
    create_sales_dfs,
    create_session,
)

DEAL_COUNT = 16_000


def create_single_row_group_lake(spark, lake_dir) -> Lake:
    lake = Lake(
        create_session(spark, {BUCKET_BYTES_CONF: "32000", TASK_SETTING: "16000"}),
        lake_dir,
    )
    sales_df = create_df(
        lake.spark,
        [sale(f"T{n}-1", amount=n / 7) for n in range(DEAL_COUNT)],
        TRANSACTIONS,
    )
    lake.bronze.transactions.replace(sales_df.coalesce(1))
    return lake


def rows_per_file(lake) -> list[int]:
    return [
        pq.read_metadata(path).num_rows
        for path in Path(lake.bronze.transactions.location).glob("*/*.parquet")
    ]


def test_merge_splits_single_bucket_row_group_across_files(spark, tmp_path):
    lake = create_single_row_group_lake(spark, tmp_path)
    for change_num in (1, 2):
        merge_changes(
            create_df(
                lake.spark,
                [make_change(change_num, "delete", f"T{change_num}-1")],
                CHANGES,
            ),
            lake,
        )
        assert (
            sum(rows_per_file(lake)) == DEAL_COUNT - change_num
            and max(rows_per_file(lake)) < DEAL_COUNT / 2
        )


def test_gold_refresh_splits_single_bucket_row_group_across_files(spark, tmp_path):
    lake = create_single_row_group_lake(spark, tmp_path)
    _, *master_dfs = create_sales_dfs(lake.spark, [])
    rebuild_gold(*master_dfs, lake)
    refresh_gold(
        create_df(lake.spark, [make_change(1, "delete", "T1-1")], CHANGES),
        *master_dfs,
        lake,
    )
    assert rows_of(lake.gold.read(), "num_transactions") == [(DEAL_COUNT - 1,)]
    assert max(rows_per_file(lake)) < DEAL_COUNT / 2


def test_gold_refresh_sorts_large_batch_in_more_tasks_than_configured_shuffle_partitions(
    spark, tmp_path, stored_steps
):
    lake = Lake(
        create_session(
            spark, {TASK_SETTING: "16000", "spark.sql.shuffle.partitions": "1"}
        ),
        tmp_path,
    )
    transactions_df, *master_dfs = create_sales_dfs(lake.spark, [sale()])
    lake.bronze.transactions.replace(transactions_df)
    changes_df = materialize(
        create_df(
            lake.spark,
            [make_change(n, "insert", f"N{n}") for n in range(DEAL_COUNT)],
            CHANGES,
        )
    )
    refresh_gold(changes_df, *master_dfs, lake)
    (latest_changes_step,) = (
        step for step in stored_steps if "is_deleted" in step.columns
    )
    assert len(latest_changes_step.files_written) > 2
    assert rows_of(lake.gold.read(), "num_transactions") == [(DEAL_COUNT + 1,)]
