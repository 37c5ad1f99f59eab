"""Tests for atomicity, crash recovery and isolation in lake tables and scratch storage."""

from contextlib import suppress
from datetime import date
from functools import partial
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from earnmark import files
from earnmark.errors import (
    ConcurrentWriteError,
    EarnmarkError,
    MissingInputError,
    SchemaMismatchError,
)
from earnmark.lake.layout import Lake
from earnmark.lake.tables import Batch
from earnmark.lake.upserts import BUCKET_BYTES, BUCKET_BYTES_CONF, Touched
from earnmark.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    shared_root,
)
from tests.support import get_file_mtimes, create_df, rows_of, create_session

SCHEMA = "key string, value int"
MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SCHEMA)


def test_earlier_versions_stay_readable(lake, rows):
    table = lake.table("t")
    assert table.replace(rows(("a", 1), ("a", 1))) == 2
    assert table.replace(rows()) == 0
    assert (rows_of(table.read(1)), rows_of(table.read())) == ([("a", 1), ("a", 1)], [])
    with pytest.raises(MissingInputError, match="version 3"):
        table.read(3)


def test_failed_write_does_not_commit_new_version(lake, spark):
    table = lake.table("t")
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    for version in (0, 1):
        with pytest.raises(Exception, match="is not true"):
            table.replace(failing_df)
        assert table.version() == version
        table.replace(spark.range(3))
    assert table.read().count() == 3


def test_batch_append_is_idempotent(lake, rows):
    table = lake.table("t")
    batches = [
        Batch("one", 0),
        Batch("two", 0),
        Batch("one", 0),
        Batch("one", 1),
        Batch("one", 1),
    ]
    assert [table.append(rows(batch), batch) for batch in batches] == [1, 1, 0, 1, 0]
    assert rows_of(table.read()) == [("one", 0), ("one", 1), ("two", 0)]


def test_append_rejects_schema_mismatch(lake, rows):
    table = lake.table("t")
    table.replace(rows(("a", 1)))
    with pytest.raises(SchemaMismatchError, match="missing column value"):
        table.append(rows(("b", 2)).drop("value"))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_table_is_readable_by_path_and_keeps_its_file_format(
    spark, lake, rows, file_format
):
    Lake(spark, lake.root, file_format).table("t").replace(rows(("a", 1)))
    table = lake.table("t")
    table.replace(rows(("b", 2)))
    table.append(rows(("c", 3)))
    assert rows_of(spark.read.load(table.location, file_format)) == [("b", 2), ("c", 3)]


@pytest.mark.parametrize("survived", range(4))
def test_interrupted_renames_are_completed_on_next_access(
    spark, lake, monkeypatch, survived
):
    def create_monthly_df(*values):
        return create_df(spark, values, "month date, value int")

    def failing_move(*args):
        if next(move_counter) == survived:
            raise RuntimeError("power cut")
        original_move(*args)

    table = lake.monthly("t")
    original_move = files.move_once
    table.replace(create_monthly_df((MARCH, 0)))
    write_cases = (
        (
            partial(table.replace, create_monthly_df((MARCH, 1), (APRIL, 2))),
            [(MARCH, 1), (APRIL, 2)],
        ),
        (
            partial(
                table.replace_months,
                create_monthly_df((APRIL, 3), (MAY, 4)),
                [APRIL, MAY],
            ),
            [(MARCH, 1), (APRIL, 3), (MAY, 4)],
        ),
    )
    for write, expected in write_cases:
        move_counter = count()
        with monkeypatch.context() as patch, suppress(RuntimeError):
            patch.setattr(files, "move_once", failing_move)
            write()
        assert rows_of(table.read()) == expected


@pytest.mark.parametrize("bucket_bytes", [BUCKET_BYTES, 2000])
def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path, bucket_bytes):
    session = create_session(spark, {BUCKET_BYTES_CONF: str(bucket_bytes)})
    table = Lake(session, tmp_path).table("t")
    table.replace(
        create_df(
            session,
            [("a", 1), ("a", 2), ("b", 3), ("b", 3), ("c", 4), (None, 5)],
            SCHEMA,
        )
    )
    for batch in ([("a", 10), ("c", -1), ("d", 11)], [("d", 12), (None, 13)]):
        updates_df = create_df(session, batch, SCHEMA)
        Touched.by(table, updates_df, "key").upsert(
            updates_df.select("key"), updates_df.filter("value >= 0")
        )
    expected = [("a", 10), ("b", 3), ("b", 3), ("d", 12), (None, 13)]
    assert (
        rows_of(table.read())
        == rows_of(spark.read.parquet(table.location), "key", "value")
        == expected
    )


def test_log_retains_previous_entries(lake):
    for number in range(5):
        log_table = lake.log("ops/t", [{"number": number}], "number int")
        assert log_table.version() == number + 1
    assert rows_of(log_table.read(), "number") == [(0,), (1,), (2,), (3,), (4,)]


def test_append_rejects_stale_base_version(lake, rows):
    table = lake.table("t")
    table.replace(rows(("a", 1)))
    table.append(rows(("b", 2)), onto=1)
    with pytest.raises(ConcurrentWriteError):
        table.append(rows(("b", 2)), onto=1)
    assert table.read().count() == 2


def test_replace_months_does_not_rewrite_other_partitions(lake, spark):
    def create_monthly_df(*values):
        return create_df(spark, values, "month date, value int")

    table = lake.monthly("t")
    table.replace(create_monthly_df((MARCH, 1), (APRIL, 2), (MAY, 3), (None, 4)))
    original_mtimes = get_file_mtimes(f"{table.location}/month={MARCH}")
    for _ in range(2):
        table.replace_months(create_monthly_df((APRIL, 20), (MARCH, 99)), [APRIL, MAY])
        assert rows_of(table.read()) == [(MARCH, 1), (APRIL, 20), (None, 4)]
    assert (
        original_mtimes
        and original_mtimes.items() <= get_file_mtimes(table.location).items()
    )
    assert rows_of(table.read_partitions([APRIL])) == [(APRIL, 20)]


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "versions" / "1.json")
    assert files.write_text_atomically(spark, path, "first é", str(tmp_path))
    assert not files.write_text_atomically(spark, path, "second", str(tmp_path))
    assert files.read_text(spark, path) == "first é"


def test_scratch_scope_deletes_only_its_own_directories(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dir = create_scratch_folder(spark, "test")
        assert scoped_dir.startswith(shared_root(spark)) and files.exists(
            spark, scoped_dir
        )
    assert not files.exists(spark, scoped_dir)
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(EarnmarkError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
