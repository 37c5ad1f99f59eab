"""Federated queries that join lake sales with the sales rep table in a single Spark plan."""

import logging
from dataclasses import asdict, dataclass
from decimal import Decimal
from pathlib import PurePosixPath
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark import files
from earnmark.errors import EarnmarkError
from earnmark.functions.money import SALES_TOTAL, as_doubles, or_zero
from earnmark.lake.layout import Lake, replace_tables
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.frames import records_to_df, union_all
from earnmark.operators.totals import compute_rep_totals
from earnmark.plans.transform import build_lake_with_silver
from earnmark.schemas import NUMBER, REPS, TEXT, enforce_schema, build_schema
from earnmark.scratch import materialize
from earnmark.sources.datasets import (
    Source,
    get_input_source,
    read_sources,
    read_sales_tables,
)

log = logging.getLogger(__name__)

# Possible values of FederationResult.mode.
MODE_LIVE = "real-connector-federation"
MODE_STAGED = "federation-style-staged-fallback"
MODE_FAILED = "federation-failed"

RESULT_EXPORT = ("top_reps", "json")
SALES_SCHEMA = build_schema(txn_id=TEXT, rep_id=TEXT, amount=NUMBER)

# Pre-aggregate both sides so the join processes one sales row per rep.
TOP_REPS_QUERY = """
WITH sales AS (
    SELECT rep_id, SUM(CAST(amount AS DECIMAL(12, 2))) AS amount, COUNT(txn_id) AS transactions
    FROM {silver} GROUP BY rep_id
), roster AS (
    SELECT rep_id, name, region, tier, quota, COUNT(*) AS copies FROM {reps} GROUP BY ALL
), sellers AS (
    SELECT name AS rep_name, region, tier, quota,
           CAST(SUM(amount * copies) AS DECIMAL(20, 2)) AS total_sales,
           SUM(transactions * copies) AS num_transactions
    FROM sales JOIN roster USING (rep_id) GROUP BY ALL
)
SELECT *, ROUND(TRY_DIVIDE(total_sales * 100, quota), 1) AS quota_attainment_pct
FROM sellers
ORDER BY total_sales DESC, rep_name NULLS LAST, region NULLS LAST, tier NULLS LAST, quota NULLS LAST
LIMIT {limit}
"""

_RESULT_SCHEMA = """mode string, success boolean, fallback_used boolean, query string,
    staged_sales bigint, staged_reps bigint, live_error string, fallback_error string,
    rows array<struct<rep_name: string, region: string, tier: string, quota: bigint,
        total_sales: double, num_transactions: bigint, quota_attainment_pct: double>>"""

_SOURCE_ERRORS = (EarnmarkError, PySparkException, Py4JJavaError)


class Route(NamedTuple):
    """The sales and rep sources for a federated query."""

    silver: Source
    reps: Source


@dataclass
class FederationResult:
    """The result rows and execution metadata of a federated query."""

    query: str
    mode: str = MODE_FAILED
    success: bool = False
    fallback_used: bool = False
    staged_sales: int | None = None
    staged_reps: int | None = None
    live_error: str | None = None
    fallback_error: str | None = None
    rows: list[dict] | None = None


def register_views(lake: Lake, live_reps: Source | None = None) -> list[str]:
    """Register the Bronze, Silver and Gold tables as temporary views and return the view names.

    `sales_reps` uses `live_reps` if provided, and the Bronze table otherwise. Lake tables that
    do not exist are skipped.
    """
    tables = {
        PurePosixPath(table.name).name: table
        for table in (*lake.bronze, lake.silver, lake.gold)
        if table.exists()
    }
    if live_reps:
        tables["sales_reps"] = live_reps
    for name, frame in zip(tables, read_sources(*tables.values())):
        frame.createOrReplaceTempView(name)
    return list(tables)


def top_reps(silver: DataFrame, reps: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top reps with their quota attainment, ordered by total sales descending.

    Unlike Gold, this uses an inner join and groups without `rep_id`: unmatched reps are dropped,
    reps with the same name and attributes are merged, and rounding is HALF_UP (away from zero).
    """
    ranked = silver.sparkSession.sql(
        TOP_REPS_QUERY, silver=silver, reps=reps, limit=limit
    )
    return as_doubles(ranked)


def run_federation(
    live: Route, fallback: Route | None, lake: Lake, limit: int = 10
) -> FederationResult:
    """Query the top reps from the live sources, or from staged copies of `fallback` if that fails.

    The result is exported on both success and failure, and includes the error from each failed attempt.
    """
    query = TOP_REPS_QUERY.format(
        silver="sales_enriched", reps="sales_reps", limit=limit
    )
    result = FederationResult(query=" ".join(query.split()))
    try:
        result.rows = _collect_top_reps(live, limit)
        result.mode, result.success = MODE_LIVE, True
    except _SOURCE_ERRORS as error:
        result.live_error = str(error)
        log.warning("the live sources failed: %s", error)
    if fallback and not result.success:
        try:
            staged_sources, row_counts = _stage(fallback, lake)
            result.rows = _collect_top_reps(staged_sources, limit)
            result.staged_sales, result.staged_reps = row_counts
            result.mode, result.success, result.fallback_used = MODE_STAGED, True, True
        except _SOURCE_ERRORS as error:
            result.fallback_error = str(error)
            log.warning("the staged fallback failed: %s", error)
    lake.export(*RESULT_EXPORT).replace(
        records_to_df(lake.spark, [asdict(result)], _RESULT_SCHEMA)
    )
    return result


def _collect_top_reps(sources: Route, limit: int) -> list[dict]:
    return [row.asDict() for row in top_reps(*read_sources(*sources), limit).collect()]


def _stage(sources: Route, lake: Lake) -> tuple[Route, list[int]]:
    """Overwrite the staging tables with typed copies of only the columns the query needs."""
    silver, reps = read_sources(*sources)
    staged_sources = Route(
        lake.table("staging/sales_enriched"), lake.table("staging/sales_reps")
    )
    row_counts = replace_tables(
        (
            staged_sources.silver,
            enforce_schema(
                silver, SALES_SCHEMA, sources.silver.location, allow_extra=True
            ),
        ),
        (
            staged_sources.reps,
            enforce_schema(reps, REPS, sources.reps.location, allow_extra=True),
        ),
    )
    return staged_sources, list(row_counts.values())


def estimate_flat_commission(
    sales_per_rep: DataFrame, reps: DataFrame, rate: Decimal, limit: int = 10
) -> DataFrame:
    """Estimate commission as a flat rate on `total_sales` for the top reps, grouped by name and region."""
    rep_counts = reps.groupBy("rep_id", "name", "region").agg(
        F.count("*").alias("copies")
    )
    return (
        sales_per_rep.join(rep_counts, "rep_id")
        .groupBy("name", "region")
        .agg(
            F.sum(F.col("total_sales") * F.col("copies"))
            .cast(SALES_TOTAL)
            .alias("total_sales")
        )
        .withColumn("estimated_commission", F.col("total_sales") * rate)
        .orderBy(
            F.desc("total_sales"), F.asc_nulls_last("name"), F.asc_nulls_last("region")
        )
        .limit(limit)
    )


def federated_top_reps(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    reps: Source | None = None,
) -> DataFrame:
    """Join the Silver table with the rep table, then export and return the top ten reps by sales.

    Reps are read from `reps` (e.g. a `RelationalSource`) if provided, and from `data_dir` otherwise.
    """
    lake = build_lake_with_silver(spark, data_dir, lake_dir)
    live = Route(lake.silver, reps or get_input_source(spark, data_dir, "sales_reps"))
    result = run_federation(live, None, lake)
    if not result.success:
        raise EarnmarkError(result.live_error)
    return lake.export(*RESULT_EXPORT).read().select(F.inline("rows"))


def federated_fallback_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Test failover by querying the top reps with all sources up, live sources down, and all down.

    An outage is simulated by pointing a source at a nonexistent table. Each output row summarizes
    the exported result of one scenario.
    """
    lake = build_lake_with_silver(spark, data_dir, lake_dir)
    failover_lake = Lake(spark, files.join(lake.root, "drills/federation"))
    available = Route(lake.silver, get_input_source(spark, data_dir, "sales_reps"))
    unavailable = Route(failover_lake.silver, failover_lake.bronze.reps)
    scenarios = {
        "all_up": (available, available),
        "live_down": (unavailable, available),
        "all_down": (unavailable, Route(unavailable.silver, available.reps)),
    }
    results = []
    for scenario, (live, fallback) in scenarios.items():
        run_federation(live, fallback, failover_lake)
        results.append(
            materialize(
                failover_lake.export(*RESULT_EXPORT)
                .read()
                .withColumn("situation", F.lit(scenario))
            )
        )

    def add_sales(total, row):
        return (total + or_zero(row["total_sales"].cast(SALES_TOTAL))).cast(SALES_TOTAL)

    result_sales = F.aggregate("rows", F.lit(0).cast(SALES_TOTAL), add_sales)
    return union_all(results).select(
        "situation",
        "mode",
        "success",
        "fallback_used",
        "staged_sales",
        "staged_reps",
        F.array_size("rows").alias("result_rows"),
        result_sales.cast("double").alias("result_sales"),
        "live_error",
        "fallback_error",
    )


def fixed_rate_estimate(
    spark: SparkSession, data_dir: str, rate: float = 0.06
) -> DataFrame:
    """Return the top ten reps with their estimated commission at a flat rate on sales (default 6%)."""
    transactions, reps, products = read_sales_tables(spark, data_dir)
    sales_per_rep = compute_rep_totals(
        filter_closed_sales(transactions), reps, products
    )
    return as_doubles(estimate_flat_commission(sales_per_rep, reps, Decimal(str(rate))))
