"""Tests for file, catalog, CSV export and database sources. The malformed lines are synthetic."""

import gzip
import sqlite3
import uuid
from contextlib import closing
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from earnmark.errors import MissingInputError, SchemaMismatchError
from earnmark.schemas import EXPORT_LINES, REPS, enforce_schema
from earnmark.scratch import materialize
from earnmark.sources import csv_export
from earnmark.sources.csv_export import HEADER, CsvExport, parse_lines
from earnmark.sources.datasets import CatalogSource, FileSource, read_sales_tables
from earnmark.sources.sqlite import SqliteSource
from tests import awkward_data
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    rep,
    rows_of,
    create_session,
)

PERSONNEL = [*awkward_data.REPS, rep("long", "ñ" * 40_000, quota=2**63 - 1)]


def test_enforce_schema_reports_all_mismatches(spark):
    df = create_df(
        spark,
        [],
        "rep_id string, name string, region string, quota double, boss string",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="missing column tier; extra column boss; quota is double",
    ):
        enforce_schema(df, REPS, "reps")


def test_file_source_normalizes_column_order_and_integer_width(spark, tmp_path):
    schema = "quota int, tier string, region string, name string, rep_id string"
    create_df(spark, [rep()[::-1]], schema).write.orc(str(tmp_path / "reps"))
    actual_df = FileSource(spark, str(tmp_path / "reps"), REPS, "orc").read()
    assert (actual_df.schema, rows_of(actual_df)) == (REPS, [rep()])


def test_error_lists_all_missing_inputs(spark, tmp_path):
    with pytest.raises(
        MissingInputError, match="sales_transactions.*sales_reps.*products"
    ):
        read_sales_tables(spark, str(tmp_path))


def test_catalog_source_reads_table(spark):
    create_df(spark, [rep()], REPS).withColumn(
        "desk", F.lit(4)
    ).createOrReplaceTempView("people")
    assert rows_of(CatalogSource(spark, "people", REPS).read()) == [rep()]
    assert not CatalogSource(spark, "no_such_catalog.hr.people", REPS).exists()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "big.csv": [f"line {number} é" if number % 7 else "" for number in range(3000)],
        "2024/a+b 100%.csv": ["one", "two"],
        "2024/big.csv": ["same name, other folder"],
    }
    (tmp_path / "2024").mkdir()
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"x\ny"))
    lines_by_file["packed.csv.gz"] = ["x", "y"]

    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": "4096"})
    expected = [
        (name, n, line)
        for name, lines in lines_by_file.items()
        for n, line in enumerate(lines, 1)
    ]
    dir_export, file_export = (
        CsvExport(session, str(tmp_path / name)) for name in ("", "2024/big.csv")
    )
    assert_same_rows(rows_of(dir_export.archive(dir_export.read())), expected)
    assert rows_of(file_export.archive(file_export.read()), "file_name", "line_no") == [
        ("big.csv", 1)
    ]


def test_parsing_split_files_matches_parsing_archived_lines(spark, tmp_path):
    valid_lines = [f"T{number},R1,P1,1.50,2024-01-15,closed" for number in range(200)]
    lines_by_file = {
        "mixed.csv": [
            HEADER,
            *valid_lines,
            *awkward_data.MALFORMED_LINES,
            *valid_lines,
        ],
        "late header.csv": ["", *[HEADER] * 200, *valid_lines],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": "4096"})
    export = CsvExport(session, str(tmp_path))
    direct_result = export.parse(export.read())
    archive_result = parse_lines(export.archive(export.read()))
    assert rows_of(direct_result.refused) == rows_of(archive_result.refused)
    assert rows_of(direct_result.records) == rows_of(
        archive_result.records.drop("line_no")
    )
    assert set(rows_of(direct_result.records, "file_name")) == {("mixed.csv",)}


def test_records_are_not_shuffled_when_file_list_exceeds_broadcast_threshold(
    spark, tmp_path
):
    for number in range(100):
        (tmp_path / f"{uuid.uuid4()}.csv").write_text(
            f"{HEADER}\nT{number},R1,P1,1,,closed"
        )
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"})
    export = CsvExport(session, str(tmp_path))
    valid_df, rejected_df = export.parse(export.read())
    assert valid_df.count() == 100 and "hashpartitioning" not in get_physical_plan(
        valid_df
    )
    assert "hashpartitioning" in get_physical_plan(rejected_df)


def test_parse_materializes_only_potentially_invalid_lines(
    spark, tmp_path, monkeypatch
):
    dates = [
        f"{year}-{month:02d}-{day:02d}"
        for year in (2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    (tmp_path / "days.csv").write_text(
        "\n".join([HEADER, *(f'T,"R",P,"1.5",{day},closed' for day in dates)])
    )
    materialized = []
    monkeypatch.setattr(
        csv_export,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    export = CsvExport(spark, str(tmp_path))
    valid_df, rejected_df = export.parse(export.read())
    assert (valid_df.count(), rejected_df.count()) == (731, len(dates) - 731)
    assert sum(df.count() for df in materialized) == rejected_df.count() + 3


def test_malformed_line_does_not_affect_next_line(spark):
    status_by_line = {
        'T,"open,P,1,2024-01-02,closed': "bad_shape",
        '"T,1","R""2"," P ","-0.50","2024-02-29",""': "ok",
        "T,R,P,1,2024-01-02": "bad_shape",
        HEADER: "bad_amount",
        "T,R,P,1.005,2023-02-29,closed": "bad_amount",
        "T,R,P,,2023-02-29,closed": "bad_date",
    }
    lines = [
        ("a", line_no, line)
        for line_no, line in enumerate([HEADER, "", *status_by_line], start=1)
    ]
    valid_df, rejected_df = parse_lines(
        create_df(spark, [*lines, ("b", 1, ",,,,,")], EXPORT_LINES)
    )
    expected_errors = {
        line: status for line, status in status_by_line.items() if status != "ok"
    }
    assert dict(rows_of(rejected_df, "line", "verdict")) == expected_errors | {
        ",,,,,": "bad_header"
    }
    assert rows_of(valid_df) == [
        ("a", 4, "T,1", 'R"2', " P ", -0.5, date(2024, 2, 29), None)
    ]


@pytest.fixture
def personnel_file(spark, tmp_path):
    """Return a SQLite source of reps with sparse rowids, in a database that also has empty and incompatible tables."""
    path = tmp_path / "staff #1?.db"
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.executescript(
            """CREATE TABLE "sales reps" (desk, QUOTA, tier, region, name, Rep_Id);
            CREATE TABLE nobody (rep_id, name, region, tier, quota);
            CREATE TABLE untiered (rep_id, name, region, quota);
            CREATE TABLE keyed (rep_id PRIMARY KEY, name, region, tier, quota) WITHOUT ROWID;
            CREATE TABLE inexact AS SELECT 'R1' rep_id, '' name, '' region, '' tier, 0.5 quota;"""
        )
        insert_sql = (
            'INSERT INTO "sales reps" (rowid, rep_id, name, region, tier, quota)'
        )
        rows = [(index**9 - 5, *row) for index, row in enumerate(PERSONNEL)]
        connection.executemany(f"{insert_sql} VALUES (?, ?, ?, ?, ?, ?)", rows)
    return SqliteSource(spark, str(path), "sales reps")
