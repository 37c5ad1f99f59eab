"""Transform: Bronze to Silver to Gold."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from earnmark.functions.money import as_doubles
from earnmark.functions.rates import STANDARD_PLAN, RatePlan
from earnmark.lake.layout import Lake
from earnmark.operators.enrich import prepare_silver_for_write
from earnmark.operators.sizing import bounded_task_size
from earnmark.operators.totals import (
    select_gold_business_columns,
    aggregate_silver,
    with_gold_ratios,
)
from earnmark.session import run_concurrently
from earnmark.sources.datasets import (
    SalesSources,
    read_sources,
    read_sales_tables,
    get_sales_sources,
)

log = logging.getLogger(__name__)


def write_silver(
    transactions: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    lake: Lake,
    plan: RatePlan = STANDARD_PLAN,
) -> int:
    """Overwrite the Silver table and return its row count."""
    silver_df = prepare_silver_for_write(transactions, reps, products, plan)
    # Enriching a full-sized input split takes minutes, so straggler tasks would leave most cores idle.
    with bounded_task_size(transactions):
        return lake.silver.replace(silver_df)


def write_gold(silver_df: DataFrame, lake: Lake) -> int:
    """Overwrite the Gold table with aggregates of stored Silver rows and return its row count."""
    return lake.gold.replace(with_gold_ratios(aggregate_silver(silver_df)))


def run_transform(
    bronze: SalesSources,
    lake: Lake,
    plan: RatePlan = STANDARD_PLAN,
    input_rows: Sequence[int] | None = None,
) -> dict[str, int]:
    """Write Silver, build Gold from it, and return the row counts of the three inputs and two outputs.

    The joins run once. Outputs are counted on write. Input counts come from file footers,
    unless the caller provides them in `input_rows`.
    This job does not validate Silver; `earnmark.plans.medallion` runs the quality gate before Gold.
    """
    input_dfs = read_sources(*bronze)
    count_actions = [] if input_rows else [df.count for df in input_dfs]
    silver_rows, *input_counts = run_concurrently(
        lake.spark, lambda: write_silver(*input_dfs, lake, plan), *count_actions
    )
    row_counts = dict(zip(bronze._fields, input_rows or input_counts))
    row_counts[lake.silver.name] = silver_rows
    row_counts[lake.gold.name] = write_gold(lake.silver.read(), lake)
    log.info("transformed: %s", row_counts)
    return row_counts


def build_lake_with_silver(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> Lake:
    """Build Silver from the source tables in `data_dir` and return the lake that contains it."""
    tables = read_sales_tables(spark, data_dir)
    lake = Lake(spark, lake_dir)
    write_silver(*tables, lake)
    return lake


def silver_sales_enriched(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return Silver: closed sales enriched with rep, product, rate and commission."""
    return as_doubles(build_lake_with_silver(spark, data_dir, lake_dir).silver.read())


def gold_commissions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write Silver and Gold; return sales, commission, margin and quota attainment per rep."""
    lake = Lake(spark, lake_dir)
    run_transform(get_sales_sources(spark, data_dir), lake)
    return select_gold_business_columns(lake.gold.read())
