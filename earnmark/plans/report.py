"""Report: round and sort Gold, aggregate it by region, and export both tables."""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import as_doubles, decimal_divide, sum_or_zero
from earnmark.lake.layout import Lake, replace_tables
from earnmark.operators.joins import join_master_tables
from earnmark.operators.totals import GOLD_KEYS, compute_gold_totals, with_gold_ratios
from earnmark.sources.datasets import read_sales_tables

log = logging.getLogger(__name__)

JSON_RECORDS = ("commissions", "json")
COMMISSIONS_SHEET = ("report/Commissions", "csv")
REGION_SHEET = ("report/By Region", "csv")


def attainment_percent(sales: Column, quota: Column | str) -> Column:
    """Return sales as a percentage of quota, rounded half-even to one decimal; null without a quota."""
    return F.bround(decimal_divide(sales * 100, quota), 1)


def rounded_mean(column: str, scale: int) -> Column:
    """Compute the exact mean of a decimal column's non-null values and round it half-even."""
    return F.bround(decimal_divide(F.sum(column), F.count(column)), scale)


def format_commissions(gold_df: DataFrame) -> DataFrame:
    """Format Gold for reporting: money to two decimals, margin to four, attainment as a percentage.

    Each metric is rounded half-even only once, from its exact value.
    """
    return gold_df.select(
        *GOLD_KEYS,
        "total_sales",
        F.bround("total_commission", 2).alias("total_commission"),
        "num_transactions",
        F.bround(decimal_divide("margin_sum", "margin_rows"), 4).alias("avg_margin"),
        attainment_percent(F.col("total_sales"), "quota").alias("quota_attainment"),
    )


def summarize_regions(commissions_df: DataFrame) -> DataFrame:
    """Aggregate by region, using the formatted rep rows so that the two report tables reconcile.

    The means are unweighted. Reps with a null region are excluded.
    """
    return (
        commissions_df.filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.count("*").alias("reps"),
            sum_or_zero("total_sales").alias("total_sales"),
            sum_or_zero("total_commission").alias("total_commission"),
            F.sum("num_transactions").alias("num_transactions"),
            rounded_mean("quota_attainment", 1).alias("avg_quota_attainment"),
            rounded_mean("avg_margin", 4).alias("avg_margin"),
        )
    )


def filter_reps(
    df: DataFrame,
    rep_ids: Collection[str] | None = None,
    regions: Collection[str] | None = None,
    tiers: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows that satisfy all of the given exact-match filters.

    A filter set to None is skipped, and a single string is treated as a one-element list.
    """
    for column, allowed in (("rep_id", rep_ids), ("region", regions), ("tier", tiers)):
        if allowed is not None:
            values = [allowed] if isinstance(allowed, str) else list(allowed)
            df = df.filter(F.col(column).isin(values))
    return df


def sort_by_sales_desc(df: DataFrame) -> DataFrame:
    """Sort by `total_sales` descending with nulls last, breaking ties on the first column."""
    return df.orderBy(F.desc_nulls_last("total_sales"), df.columns[0])


def run_report(lake: Lake) -> dict[str, int]:
    """Overwrite the JSON export and both report tables from Gold; return their row counts."""
    commissions_df = format_commissions(lake.gold.read())
    row_counts = replace_tables(
        (lake.export(*JSON_RECORDS), sort_by_sales_desc(commissions_df)),
        (lake.export(*COMMISSIONS_SHEET), sort_by_sales_desc(commissions_df)),
        (
            lake.export(*REGION_SHEET),
            sort_by_sales_desc(summarize_regions(commissions_df)),
        ),
    )
    log.info("exported: %s", row_counts)
    return row_counts


def read_exported_commissions(lake: Lake) -> DataFrame:
    """Read the per-rep report rows from the JSON export."""
    return as_doubles(lake.export(*JSON_RECORDS).read())


def commissions_report(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write Gold, export it as JSON records and a two-table report, and return the records."""
    totals_df = compute_gold_totals(*read_sales_tables(spark, data_dir))
    lake = Lake(spark, lake_dir)
    lake.gold.replace(with_gold_ratios(totals_df))
    run_report(lake)
    return read_exported_commissions(lake)


def region_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return rep count, sales, commission, mean attainment and mean margin per region."""
    totals_df = compute_gold_totals(*read_sales_tables(spark, data_dir))
    lake = Lake(spark, lake_dir)
    summary_table = lake.table("gold/region_summary")
    summary_table.replace(summarize_regions(format_commissions(totals_df)))
    lake.export(*REGION_SHEET).replace(sort_by_sales_desc(summary_table.read()))
    return as_doubles(summary_table.read())


def commissions_filtered(
    spark: SparkSession,
    data_dir: str,
    rep_ids: Collection[str] | None = None,
    regions: Collection[str] | None = ("NORTE", "SUR"),
    tiers: Collection[str] | None = ("Mid", "Senior"),
) -> DataFrame:
    """Return the formatted commissions table for the given reps, regions and tiers.

    Commission is computed only for matching reps: the id filter is pushed down to the scan, and the
    region and tier filters are applied through a semi join on reps before the product join.
    """
    transactions, reps, products = read_sales_tables(spark, data_dir)
    filtered_sales_df = filter_reps(transactions, rep_ids)
    filtered_reps_df = filter_reps(reps, rep_ids, regions, tiers)
    if regions is not None or tiers is not None:
        filtered_sales_df = join_master_tables(
            filtered_sales_df, "left_semi", rep_id=filtered_reps_df.select("rep_id")
        )
    return as_doubles(
        format_commissions(
            compute_gold_totals(filtered_sales_df, filtered_reps_df, products)
        )
    )
