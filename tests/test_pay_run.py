"""End-to-end tests for the batch jobs, mostly run through the CLI."""

import csv
import json
import shlex
import sqlite3
from contextlib import closing
from pathlib import Path

import pytest

from earnmark.cli import main
from earnmark.errors import QualityCheckError
from earnmark.functions.money import as_doubles
from earnmark.plans import federation, medallion, publishing, report, settlement
from earnmark.schemas import CHANGES, QUALITY_RULES, TRANSACTIONS
from earnmark.sources.csv_export import HEADER
from earnmark.sources.datasets import get_sales_sources
from tests.support import (
    make_change,
    get_file_mtimes,
    product,
    rep,
    rows_of,
    sale,
    write_rows,
    write_tables,
)

SPECIAL_CHARS_NAME = ' Íñigo "Ini",\nJr. '
# The last line is deliberately malformed.
EXPORT_CSV = f"""{HEADER}
T1,R1,P1,100.00,2024-01-15,closed
T2,R2,P1,900.00,2024-02-15,closed
T3,R2,P1,5.00,2024-02-15,pending
T4,R2,P1,n/a,2024-02-15,closed
"""


@pytest.fixture
def data(tmp_path) -> str:
    folder = write_tables(
        tmp_path / "data",
        sales_transactions=[
            sale(),
            sale(),
            sale("T2", "R2", amount=None),
            sale("T3", status=None),
        ],
        sales_reps=[rep(), rep("R2", SPECIAL_CHARS_NAME, "NORTE", "Mid", None)],
        products=[product()],
    )
    Path(folder, "export.csv").write_text(EXPORT_CSV)
    return folder


@pytest.fixture
def command(lake, data, capsys):
    """Provide a CLI runner that expands DATA to the data folder and returns the exit code and output."""

    def run_cli(command_line: str) -> tuple[int, dict | str]:
        master_data_args = (
            "--reps DATA/sales_reps.parquet --products DATA/products.parquet"
        )
        args = shlex.split(command_line.replace("MASTERS", master_data_args))
        exit_code = main(
            [*(arg.replace("DATA", data) for arg in args), "--lake", lake.root]
        )
        captured = capsys.readouterr()
        return exit_code, json.loads(captured.out) if captured.out else captured.err

    return run_cli


def export_files(table) -> list[Path]:
    return sorted(Path(table.location).glob("part-*"))


def test_pipeline_runs_from_csv_export_to_report(command, lake):
    for _ in range(2):
        exit_code, row_counts = command("ingest --csv DATA/export.csv MASTERS")
        assert (exit_code, list(row_counts.values())) == (0, [3, 2, 1, 1])
    assert rows_of(lake.refused_lines.read()) == [
        ("export.csv", 5, EXPORT_CSV.split()[-1], "bad_amount")
    ]
    assert list(command("transform")[1].values()) == [3, 2, 1, 2, 2]
    assert lake.silver.read().select("ingested_at").dropna().distinct().count() == 1
    exit_code, quality_result = command("quality")
    assert (exit_code, quality_result["evaluated"], quality_result["unsuccessful"]) == (
        0,
        10,
        0,
    )
    for _ in range(2):
        exit_code, report_result = command("report")
        assert (exit_code, report_result["exports/commissions"]["records"]) == (0, 2)
    assert lake.spark.read.json(f"{lake.root}/exports/commissions").count() == 2

    text = "".join(
        path.read_text() for path in export_files(lake.export(*report.JSON_RECORDS))
    )
    top_rep, second_rep = map(json.loads, text.splitlines())
    assert (
        top_rep["name"],
        top_rep["total_commission"],
        top_rep["quota_attainment"],
    ) == (SPECIAL_CHARS_NAME, 10.8, None)
    assert list(second_rep.values()) == [
        "R1",
        "Ana",
        "SUR",
        "Senior",
        1000,
        100.0,
        1.6,
        1,
        0.2,
        10.0,
    ]
    for sheet, column, expected in (
        (report.COMMISSIONS_SHEET, "name", [SPECIAL_CHARS_NAME, "Ana"]),
        (report.REGION_SHEET, "region", ["NORTE", "SUR"]),
    ):
        parts = (
            path.read_text().splitlines(True)
            for path in export_files(lake.export(*sheet))
        )
        assert [
            row[column] for part in parts for row in csv.DictReader(part)
        ] == expected


@pytest.mark.parametrize(
    ("line", "named"),
    [
        (
            "ingest --csv DATA/a --reps DATA/b --products DATA/products.parquet",
            ["data/a", "data/b"],
        ),
        (
            "ingest --transactions DATA/products.parquet MASTERS",
            ["missing column txn_id"],
        ),
        ("transform", ["bronze/transactions", "bronze/sales_reps", "bronze/products"]),
        ("quality", ["silver/sales_enriched"]),
        ("report", ["gold/commissions"]),
        ("query txn_id_gaps --data DATA --set depth=3", ["depth"]),
        ("query clawback_reserve --data DATA --set last_month=december", ["december"]),
    ],
)
def test_job_reports_invalid_input_and_writes_nothing(command, lake, line, named):
    exit_code, message = command(line)
    assert exit_code == 1 and all(name in message for name in named)
    assert not Path(lake.root).exists()


def test_failed_quality_checks_block_gold_unless_warn_only(command, lake):
    run_cmd = (
        "run --transactions DATA/sales_transactions.parquet MASTERS --run-id march"
    )
    exit_code, message = command(run_cmd)
    assert exit_code == 1 and "txn_id is unique" in message
    assert command("quality --publish")[0] == 1
    assert not lake.gold.exists()

    upstream_mtimes = get_file_mtimes(f"{lake.root}/bronze") | get_file_mtimes(
        f"{lake.root}/silver"
    )
    exit_code, summary = command(f"{run_cmd} --warn-only")
    assert exit_code == 0 and next(iter(summary["written"])) == "gold/commissions"
    assert (
        get_file_mtimes(f"{lake.root}/bronze") | get_file_mtimes(f"{lake.root}/silver")
        == upstream_mtimes
    )

    lake_mtimes = get_file_mtimes(lake.root)
    assert command(run_cmd) == (0, {"run_id": "march", "written": {}})
    assert get_file_mtimes(lake.root) == lake_mtimes
    assert rows_of(medallion.describe_run(lake, "march")) == [
        ("bronze", 1, 4, 300.0),
        ("gold", 2, 2, 200.0),
        ("report", 2, 2, 200.0),
        ("silver", 1, 3, 200.0),
    ]


def test_rule_table_overrides_default_checks_and_must_be_valid(command, lake, data):
    def write_rules(*columns: str) -> str:
        rows = [
            (n, "not_null", column, None, None, None, None)
            for n, column in enumerate(columns)
        ]
        write_rows(Path(data, "rules.parquet"), rows, QUALITY_RULES)
        return "--rules DATA/rules.parquet"

    assert (
        command(
            f"run --transactions DATA/sales_transactions.parquet MASTERS {write_rules('date')}"
        )[0]
        == 0
    )
    exit_code, quality_result = command(f"quality {write_rules('date', 'quota')}")
    assert (exit_code, quality_result["failed_checks"]) == (1, ["1: quota is not null"])
    for columns, expected_error in (
        (["date", "currency"], "do not fit Silver: 1"),
        ([], "is empty"),
    ):
        exit_code, message = command(f"quality --publish {write_rules(*columns)}")
        assert exit_code == 1 and expected_error in message
    assert lake.gold.version() == 1


def test_resumed_run_reruns_stage_whose_table_was_overwritten(spark, lake, data):
    sources = get_sales_sources(spark, data)
    with pytest.raises(QualityCheckError):
        medallion.run_medallion(sources, lake, "april")
    lake.silver.replace(lake.silver.read().limit(0))
    row_counts = medallion.run_medallion(
        sources, lake, "april", stop_on_failed_checks=False
    )
    assert list(row_counts.items())[:2] == [
        ("silver/sales_enriched", 3),
        ("gold/commissions", 2),
    ]


def test_row_audit_retains_previous_runs(spark, lake, data):
    runs = [
        set(rows_of(medallion.layer_row_audit(spark, data, lake.root), "run_id"))
        for _ in range(2)
    ]
    assert [len(ids) for ids in runs] == [1, 1] and runs[0] != runs[1]
    assert lake.table(medallion.ROW_AUDIT).read().count() == 10


def test_federation_fails_only_if_live_and_fallback_fail_and_always_writes_result(
    command, lake
):
    exit_code, failed_result = command("federate --reps-table hr.people.reps")
    assert (exit_code, failed_result["mode"], failed_result["rows"]) == (
        1,
        federation.MODE_FAILED,
        None,
    )
    saved_result = lake.export(*federation.RESULT_EXPORT).read().first()
    assert (
        "hr.people.reps" in saved_result.live_error
        and "sales_enriched" in saved_result.fallback_error
    )

    command("ingest --csv DATA/export.csv MASTERS")
    command("transform")
    exit_code, live_result = command("federate --reps DATA/sales_reps.parquet")
    assert (exit_code, live_result["mode"], live_result["live_error"]) == (
        0,
        federation.MODE_LIVE,
        None,
    )
    assert [row["rep_name"] for row in live_result["rows"]] == [
        SPECIAL_CHARS_NAME,
        "Ana",
    ]

    exit_code, staged_result = command("federate --jdbc-url jdbc:derby:memory:absent")
    assert (exit_code, staged_result["mode"], staged_result["fallback_error"]) == (
        0,
        federation.MODE_STAGED,
        None,
    )
    assert (
        staged_result["rows"],
        staged_result["staged_sales"],
        staged_result["staged_reps"],
    ) == (live_result["rows"], 2, 2)


def test_sql_joins_lake_with_live_or_bronze_rep_table(command, data):
    def execute_hr_sql(statement: str) -> None:
        with closing(sqlite3.connect(f"{data}/hr.db")) as connection:
            connection.executescript(statement)

    execute_hr_sql("""CREATE TABLE sales_reps (rep_id, name, region, tier, quota);
        INSERT INTO sales_reps VALUES ('R1', 'Ana', 'SUR', 'Senior', 1000)""")
    command(
        "run --csv DATA/export.csv --sqlite DATA/hr.db --products DATA/products.parquet"
    )
    execute_hr_sql("UPDATE sales_reps SET region = 'CENTRO'")

    sql_cmd = """sql 'SELECT r.region, DOUBLE(SUM(commission_amt)) AS earned
        FROM sales_enriched JOIN sales_reps r USING (rep_id) GROUP BY ALL'"""
    assert command(sql_cmd)[1]["preview"] == [{"region": "SUR", "earned": 1.6}]
    assert (
        command(f"{sql_cmd} --sqlite DATA/hr.db")[1]["preview"][0]["region"] == "CENTRO"
    )
    assert command("sql 'SELECT * FROM payroll'")[0] == 1


def test_export_can_be_archived_and_audited_before_ingestion(command):
    exit_code, archive_result = command("archive --csv DATA/export.csv")
    (audit,) = archive_result["files"]["preview"]
    assert (exit_code, audit["file_name"], audit["verdict"], audit["data_lines"]) == (
        0,
        "export.csv",
        "ok",
        4,
    )


def test_catalog_export_reports_provenance(command):
    exit_code, provenance = command(
        "catalog --products DATA/products.parquet --limit 50"
    )
    assert (exit_code, provenance["staged_rows"]) == (
        0,
        1,
    ) and "GROUP BY category" in provenance["query"]
    (part_file,) = Path(provenance["rows_at"]).glob("part-*")
    assert json.loads(part_file.read_text()) == {
        "category": "Software",
        "products": 1,
        "avg_margin": 0.2,
    }


def test_merge_stream_and_restate_run_after_ingestion(command, lake, data):
    command("ingest --csv DATA/export.csv MASTERS")
    write_rows(Path(data, "feed/1.parquet"), [make_change(1, "delete", "T2")], CHANGES)
    assert command("merge --changes DATA/feed") == (
        0,
        {"deals_moved": 1, "gold_rows_written": 1},
    )
    write_rows(Path(data, "inbox/1.parquet"), [sale("T9", amount=5.0)], TRANSACTIONS)
    assert command("stream gold --inbox DATA/inbox") == (
        0,
        {"stream": "gold", "batches": [0]},
    )
    assert rows_of(lake.gold.read(), "rep_id", "total_sales") == [("R1", 105)]
    assert command("restate") == (0, {"rows": 1})
    assert command("restate --months 2024-01") == (0, {"rows": 1})
    assert command("restate --months 2024-02") == (0, {"rows": 0})


def test_transform_after_merge_leaves_gold_unchanged(command, lake, data):
    command("ingest --csv DATA/export.csv MASTERS --lake-format orc")
    write_rows(
        Path(data, "feed.parquet"),
        [make_change(1, "delete", "T2"), make_change(2, "insert", "N")],
        CHANGES,
    )
    command("merge --changes DATA/feed.parquet --lake-format orc")
    merged_rows = rows_of(lake.gold.read())
    command("transform")
    assert (
        rows_of(lake.spark.read.orc(lake.gold.location)) == merged_rows
        and len(merged_rows) == 1
    )


def test_settlement_stops_on_failed_checks_and_pays_exactly_once(command, lake, data):
    settle_cmd = "settle --payouts DATA/payouts.parquet"
    command("ingest --transactions DATA/sales_transactions.parquet MASTERS")
    assert (
        command(settle_cmd)[0] == 1
        and not lake.table(settlement.PAYMENT_LEDGER).exists()
    )
    assert [command(f"{settle_cmd} --warn-only")[1]["reps_paid"] for _ in range(2)] == [
        1,
        0,
    ]

    write_rows(
        Path(data, "feed.parquet"),
        [make_change(1, "insert", "N1"), make_change(2, "insert", "N2", rep_id="R7")],
        CHANGES,
    )
    command(f"{settle_cmd} --warn-only --changes DATA/feed.parquet")
    payments_df = as_doubles(lake.table(settlement.PAYMENT_LEDGER).read())
    assert rows_of(payments_df, "rep_id", "payment") == [("R1", 1.6), ("R1", 3.2)]
    assert rows_of(
        as_doubles(lake.table(settlement.HELD_REPS).read()), "rep_id", "balance"
    ) == [("R7", 0.8)]


def test_failed_delivery_preserves_previous_exports(command, spark, data, monkeypatch):
    command("ingest --csv DATA/export.csv MASTERS")
    assert command("deliver --to DATA/outbox")[1]["top_reps_json"] == 2
    monkeypatch.setattr(
        publishing,
        "top_reps",
        lambda *tables: spark.range(9).selectExpr("1 / (id - 8) AS x"),
    )
    assert command("deliver --to DATA/outbox")[0] == 1
    assert rows_of(spark.read.json(f"{data}/outbox/top_reps_json"), "total_sales") == [
        (100.0,),
        (900.0,),
    ]


def test_catalog_registers_lake_tables_without_replacing_managed_tables(command, spark):
    assert (
        command(
            "publish --csv DATA/export.csv MASTERS --lake-format orc --prefix trial_"
        )[0]
        == 0
    )
    assert rows_of(
        spark.newSession().sql("SELECT rep_id FROM trial_gold.commissions")
    ) == [("R1",), ("R2",)]
    spark.sql("CREATE DATABASE taken_gold")
    spark.range(3).write.saveAsTable("taken_gold.commissions")
    assert command("register --prefix taken_")[0] == 1
    assert spark.table("taken_gold.commissions").count() == 3


def test_merges_accumulate_until_new_extract_is_ingested(command, lake, data):
    def merge_new_deal(change_id: int) -> list[tuple]:
        write_rows(
            Path(data, "feed.parquet"),
            [make_change(change_id, "insert", f"N{change_id}")],
            CHANGES,
        )
        command("merge --changes DATA/feed.parquet")
        return rows_of(lake.gold.read(), "total_sales")

    command("ingest --csv DATA/export.csv MASTERS")
    assert [merge_new_deal(1), merge_new_deal(2)] == [
        [(200,), (900,)],
        [(300,), (900,)],
    ]
    command("ingest --transactions DATA/sales_transactions.parquet MASTERS")
    assert merge_new_deal(3) == [(300,), (None,)]


def test_queries_can_be_listed_and_run_with_parameters(command, capsys):
    assert main(["list"]) == 0 and "bonus_pool_allocation" in capsys.readouterr().out
    exit_code, result = command(
        "query bonus_pool_allocation --data DATA --set pool_cents=7"
    )
    assert (exit_code, result["preview"]) == (
        0,
        [{"rep_id": "R1", "sales_cents": 20000, "bonus_cents": 7}],
    )


def test_ingest_rejects_extra_column_in_hr_database(command, lake, data):
    with closing(sqlite3.connect(f"{data}/hr.db")) as connection:
        connection.execute(
            "CREATE TABLE sales_reps (rep_id, name, region, tier, quota, salary)"
        )
    exit_code, message = command(
        "ingest --csv DATA/export.csv --sqlite DATA/hr.db --products DATA/products.parquet"
    )
    assert (
        exit_code == 1
        and "extra column salary" in message
        and not Path(lake.root).exists()
    )
