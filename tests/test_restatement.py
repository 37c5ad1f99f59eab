"""Tests for shuffling and compression when writing Silver partitioned by month."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from earnmark.lake.layout import Lake
from earnmark.plans.restatement import _build_monthly_silver, write_monthly_silver
from earnmark.sources.datasets import read_sales_tables
from tests.support import get_physical_plan, sale, create_sales_dfs, create_session


def test_sales_are_repartitioned_by_month_before_broadcast_joins(spark, folders):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"})
    plan = get_physical_plan(
        _build_monthly_silver(*read_sales_tables(session, folders["small"]))
    )
    (shuffled_columns,) = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert "txn_id" in shuffled_columns and "name" not in shuffled_columns


@pytest.mark.parametrize(
    ("settings", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_silver_uses_zstd_unless_session_overrides_codec(
    spark, tmp_path, settings, codec
):
    lake = Lake(create_session(spark, settings), tmp_path)
    write_monthly_silver(*create_sales_dfs(lake.spark, [sale()]), lake)
    (path,) = Path(lake.root).rglob("*.parquet")
    assert pq.read_metadata(path).row_group(0).column(0).compression == codec
