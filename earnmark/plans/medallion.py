"""Resumable end-to-end commission pipeline, from source ingestion to report export."""

import logging
import uuid
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from earnmark.errors import MissingInputError
from earnmark.functions.money import SALES_TOTAL, as_doubles, sum_or_zero
from earnmark.lake.layout import Lake
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.frames import union_all
from earnmark.plans.ingest import land_bronze
from earnmark.plans.quality import validate_silver
from earnmark.plans.report import JSON_RECORDS, run_report
from earnmark.plans.transform import write_gold, write_silver
from earnmark.session import run_concurrently
from earnmark.sources.datasets import SalesSources, read_sources, get_sales_sources

log = logging.getLogger(__name__)

RUN_LOG = "ops/run_log"
ROW_AUDIT = "ops/row_audit"

_RUN_LOG_SCHEMA = """run_id string, attempt int, stage string, inputs string, target string,
    table_version int, row_count bigint"""
_ROW_AUDIT_SCHEMA = """target string, inputs string, rows_in bigint, rows_dropped bigint,
    rows_added bigint, rows_out bigint, run_id string"""


def new_run_id() -> str:
    """Generate a unique run ID."""
    return uuid.uuid4().hex


def run_medallion(
    sources: SalesSources,
    lake: Lake,
    run_id: str,
    stop_on_failed_checks: bool = True,
    rules: DataFrame | None = None,
) -> dict[str, int]:
    """Run the bronze, silver, gold and report stages and return the number of rows written per table.

    Each stage reads the previous stage's stored output and is recorded in the run log on completion.
    Rerunning with the same `run_id` skips completed stages unless their tables have since been
    overwritten. Before Gold is written, Silver is validated against the default quality checks or
    the `rules` table. Failures stop the run, or only warn if `stop_on_failed_checks` is False.
    """
    stages = (
        ("bronze", sources, partial(land_bronze, sources, lake)),
        ("silver", lake.bronze, partial(_run_silver_stage, lake)),
        (
            "gold",
            [lake.silver],
            partial(_run_gold_stage, lake, stop_on_failed_checks, rules),
        ),
        ("report", [lake.gold], partial(run_report, lake)),
    )
    entries = _get_latest_log_entries(lake, run_id)
    attempt = 1 + max((entry.attempt for entry in entries), default=0)
    rows_written: dict[str, int] = {}
    upstream_attempt = 0
    for stage, inputs, run_stage in stages:
        stage_entries = [entry for entry in entries if entry.stage == stage]
        if (
            stage_entries
            and stage_entries[0].attempt >= upstream_attempt
            and _are_versions_current(stage_entries, lake)
        ):
            log.info(
                "run %s: %s was finished by attempt %d",
                run_id,
                stage,
                stage_entries[0].attempt,
            )
            upstream_attempt = stage_entries[0].attempt
            continue
        row_counts = run_stage()
        common_fields = {"run_id": run_id, "attempt": attempt, "stage": stage}
        common_fields["inputs"] = ",".join(source.location for source in inputs)
        records = [
            common_fields
            | {
                "target": name,
                "table_version": lake.table(name).version(),
                "row_count": row_count,
            }
            for name, row_count in row_counts.items()
        ]
        lake.log(RUN_LOG, records, _RUN_LOG_SCHEMA)
        log.info("run %s: %s wrote %s", run_id, stage, row_counts)
        rows_written |= row_counts
        upstream_attempt = attempt
    return rows_written


def _run_silver_stage(lake: Lake) -> dict[str, int]:
    return {lake.silver.name: write_silver(*read_sources(*lake.bronze), lake)}


def _run_gold_stage(
    lake: Lake, stop_on_failed_checks: bool, rules: DataFrame | None
) -> dict[str, int]:
    return {
        lake.gold.name: write_gold(
            validate_silver(lake, stop_on_failed_checks, rules), lake
        )
    }


def _get_latest_log_entries(lake: Lake, run_id: str) -> list[Row]:
    """Return the run's log entries for the latest successful attempt of each stage."""
    run_log = lake.table(RUN_LOG)
    if not run_log.exists():
        return []
    entries = run_log.read().filter(F.col("run_id") == run_id).collect()
    latest_attempts = {
        entry.stage: entry.attempt
        for entry in sorted(entries, key=lambda row: row.attempt)
    }
    return [entry for entry in entries if entry.attempt == latest_attempts[entry.stage]]


def _are_versions_current(entries: list[Row], lake: Lake) -> bool:
    return all(
        lake.table(entry.target).version() == entry.table_version for entry in entries
    )


def describe_run(lake: Lake, run_id: str) -> DataFrame:
    """Return the latest successful attempt, row count and total amount per stage of a completed run."""
    outputs = (
        (lake.bronze.transactions, "amount"),
        (lake.silver, "amount"),
        (lake.gold, "total_sales"),
        (lake.export(*JSON_RECORDS), "total_sales"),
    )
    entries_by_target = {
        entry.target: entry for entry in _get_latest_log_entries(lake, run_id)
    }
    if any(table.name not in entries_by_target for table, _ in outputs):
        raise MissingInputError(f"run {run_id} has not finished")
    summaries = (
        table.read(entries_by_target[table.name].table_version).agg(
            F.lit(entries_by_target[table.name].stage).alias("stage"),
            F.lit(entries_by_target[table.name].attempt).alias("written_by"),
            F.count("*").alias("row_count"),
            sum_or_zero(F.col(amount_column).cast(SALES_TOTAL)).alias("total_amount"),
        )
        for table, amount_column in outputs
    )
    return as_doubles(union_all(summaries))


def audit_layers(sources: SalesSources, lake: Lake) -> DataFrame:
    """Write Bronze, Silver and Gold and reconcile each layer's input and output row counts.

    Silver filters out non-closed transactions and gains rows from duplicate master table keys; Gold
    aggregates rows. Appends the counts to the row audit table and returns this run's records.
    """
    run_id = new_run_id()

    def build_audit_record(
        target: str, inputs: str, rows_in: int, rows_retained: int, rows_out: int
    ) -> dict:
        counts = {
            "rows_in": rows_in,
            "rows_dropped": rows_in - rows_retained,
            "rows_added": rows_out - rows_retained,
        }
        return {
            "target": target,
            "inputs": inputs,
            **counts,
            "rows_out": rows_out,
            "run_id": run_id,
        }

    counts_by_table = land_bronze(sources, lake)
    bronze = read_sources(*lake.bronze)
    silver_count, closed_count = run_concurrently(
        lake.spark,
        partial(write_silver, *bronze, lake),
        filter_closed_sales(bronze[0]).count,
    )
    gold_count = write_gold(lake.silver.read(), lake)

    targets = [table.name.replace("/", "_") for table in lake.bronze]
    bronze_counts = [counts_by_table[table.name] for table in lake.bronze]
    records = [
        build_audit_record(
            target, PurePosixPath(source.location).stem, row_count, row_count, row_count
        )
        for target, source, row_count in zip(targets, sources, bronze_counts)
    ]
    records.append(
        build_audit_record(
            "silver", ",".join(targets), bronze_counts[0], closed_count, silver_count
        )
    )
    records.append(
        build_audit_record("gold", "silver", silver_count, gold_count, gold_count)
    )
    audit = lake.log(ROW_AUDIT, records, _ROW_AUDIT_SCHEMA).read()
    return audit.filter(F.col("run_id") == run_id).drop("logged_at")


def layer_row_audit(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build all layers and return each layer's sources and input, dropped, added and output row counts."""
    return audit_layers(get_sales_sources(spark, data_dir), Lake(spark, lake_dir))
