"""Tests for shuffling and compression in the Silver stream."""

import pyarrow.parquet as pq

from earnmark.lake.layout import Lake
from earnmark.lake.tables import Table
from earnmark.operators import sizing
from earnmark.sources.datasets import read_sales_tables
from earnmark.streaming.runner import replay
from earnmark.streaming.sales import append_silver
from tests.support import get_physical_plan, create_session


def test_row_group_sized_batch_is_compressed_and_not_shuffled(
    spark, folders, tmp_path, monkeypatch
):
    lake = Lake(create_session(spark, {}), tmp_path / "lake")
    monkeypatch.setattr("earnmark.scratch.shared_root", lambda session: str(tmp_path))
    transactions, reps, products = read_sales_tables(lake.spark, folders["small"])
    monkeypatch.setattr(sizing, "estimated_bytes", lambda df: sizing.ROW_GROUP_BYTES)
    plans, codecs = [], set()

    def fake_append(table, df, batch):
        plans.append(get_physical_plan(df))
        codecs.update(
            pq.read_metadata(path).row_group(0).column(0).compression
            for path in tmp_path.rglob("*.parquet")
        )

    monkeypatch.setattr(Table, "append", fake_append)
    replay(
        transactions,
        "date",
        lambda stream: append_silver(stream, reps, products, lake),
        1,
    )
    assert len(plans) == 1 and "RoundRobinPartitioning" not in plans[0]
    assert codecs == {"ZSTD"}
