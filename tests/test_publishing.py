"""Tests that publishing a lake in a second format matches a full rebuild without recomputing the tables."""

import uuid

import pytest

from earnmark.lake.layout import Lake
from earnmark.lake.tables import Table
from earnmark.plans.publishing import lake_catalog_publish, publish_lake
from earnmark.sources.datasets import get_sales_sources
from tests.support import get_physical_plan, product, rep, rows_of, sale, write_tables


@pytest.fixture
def data(tmp_path) -> str:
    # Synthetic rows with nulls, duplicates, a whitespace-padded ID and an empty name.
    return write_tables(
        tmp_path / "data",
        sales_transactions=[
            sale(),
            sale(),
            sale(None, None, None, None, None),
            sale("T2", " R1 "),
            sale("T3", "R2"),
        ],
        sales_reps=[rep(), rep("R2", "", None, None, 0), rep("R2")],
        products=[product()],
    )


@pytest.fixture
def prefix() -> str:
    return f"case_{uuid.uuid4().hex}_"


def test_publishing_two_formats_joins_and_aggregates_once(
    spark, data, prefix, monkeypatch
):
    plans, original_stage = [], Table._stage

    def spy_stage(table, df, manifest):
        plans.append(get_physical_plan(df))
        return original_stage(table, df, manifest)

    monkeypatch.setattr(Table, "_stage", spy_stage)
    lake_catalog_publish(spark, data, prefix=prefix)
    assert len(plans) == 10
    assert [
        sum(operator in plan for plan in plans)
        for operator in ("Join", "HashAggregate")
    ] == [1, 1]


def test_publish_does_not_recount_written_rows(spark, lake, data, prefix, monkeypatch):
    count_calls = []
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda df: count_calls.append(df.columns)
    )
    publish_lake(get_sales_sources(spark, data), lake, prefix)
    assert lake.gold.exists() and not count_calls


@pytest.mark.parametrize("first_format", ["parquet", "csv"])
def test_second_format_matches_full_rebuild(
    spark, lake, data, prefix, tmp_path, first_format
):
    lake_catalog_publish(spark, data, lake.root, (first_format, "orc"), prefix)
    rebuilt_tables = publish_lake(
        get_sales_sources(spark, data), Lake(spark, tmp_path / "rebuilt", "orc"), prefix
    )
    for table in rebuilt_tables.values():
        actual_df = spark.read.orc(lake.table(table.name).location)
        expected_df = spark.read.orc(table.location)
        assert actual_df.schema == expected_df.schema
        assert rows_of(actual_df.drop("ingested_at")) == rows_of(
            expected_df.drop("ingested_at")
        )
    assert (
        lake.silver.read().first().ingested_at > lake.silver.read(1).first().ingested_at
    )
