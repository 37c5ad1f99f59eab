"""Tests for task sizing when writing Silver."""

from pathlib import Path

import pyarrow.parquet as pq

from earnmark.lake.layout import Lake
from earnmark.operators.sizing import TASK_SETTING
from earnmark.plans.transform import write_silver
from tests.support import sale, create_sales_dfs, create_session


def test_silver_is_written_in_small_tasks(spark, tmp_path):
    session = create_session(
        spark, {TASK_SETTING: "16000", "spark.sql.files.minPartitionNum": "1"}
    )
    lake = Lake(session, tmp_path)
    transactions, *dimensions = create_sales_dfs(
        session, [sale(f"T{n}", amount=n / 4) for n in range(4000)]
    )
    lake.bronze.transactions.replace(transactions.repartition(4))
    assert write_silver(lake.bronze.transactions.read(), *dimensions, lake) == 4000
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in Path(lake.silver.location).glob("*.parquet")
        )
        < 2000
    )
