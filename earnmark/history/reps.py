"""Rep revision history: master table upserts, an SCD Type 2 dimension and point-in-time commissions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import COMMISSION, as_doubles, sum_or_zero
from earnmark.functions.rates import STANDARD_PLAN, RatePlan
from earnmark.lake.layout import Lake
from earnmark.lake.tables import Table
from earnmark.operators.changes import get_latest_per_key
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.frames import union_all
from earnmark.operators.joins import lookup
from earnmark.operators.totals import GOLD_KEYS, REP_ATTRIBUTES, compute_margin_totals
from earnmark.sources.datasets import read_input, read_inputs

REP_MASTER = "silver/rep_master"
REP_VERSIONS = "silver/rep_versions"


def merge_revisions(reps: DataFrame, revisions: DataFrame, as_of: str) -> DataFrame:
    """Return the rep table with all rows of each rep replaced by its latest revision up to `as_of`.

    The `action` column marks each row as 'inserted', 'updated', 'unchanged', or 'kept' for reps
    without such a revision.
    """
    effective_revisions = revisions.filter(F.col("effective_date") <= as_of)
    latest_revisions = get_latest_per_key(
        effective_revisions, ["rep_id"], ["effective_date", "revision_id"]
    )
    attributes = F.struct(*REP_ATTRIBUTES)
    existing_reps = reps.groupBy("rep_id").agg(
        F.count("*").alias("rows"), F.max(attributes).alias("held")
    )
    action = (
        F.when(F.col("rows").isNull(), "inserted")
        .when((F.col("rows") == 1) & (F.col("held") == attributes), "unchanged")
        .otherwise("updated")
    )
    revised_reps = latest_revisions.join(existing_reps, "rep_id", "left").select(
        *GOLD_KEYS, action.alias("action")
    )
    unmatched_reps = lookup(
        reps, effective_revisions.select("rep_id").distinct(), ["rep_id"], "left_anti"
    )
    return revised_reps.unionByName(
        unmatched_reps.select(*GOLD_KEYS, F.lit("kept").alias("action"))
    )


def upsert_reps(table: Table, revisions: DataFrame, as_of: str) -> int:
    """Upsert the revisions into a stored rep table and return its new row count."""
    return table.replace(merge_revisions(table.read(), revisions, as_of))


def get_latest_daily_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each rep and effective date.

    The result has at most one row per rep and day, which bounds the size of downstream per-rep windows.
    """
    return get_latest_per_key(revisions, ["rep_id", "effective_date"], ["revision_id"])


def build_scd2_reps(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 rep dimension with contiguous validity periods; `valid_to` is exclusive.

    A no-op revision does not create a new version, but reverting to earlier values does.
    """
    rep_window = Window.partitionBy("rep_id").orderBy("effective_date")
    attributes = F.struct(*REP_ATTRIBUTES)
    return (
        get_latest_daily_revisions(revisions)
        .withColumn("same", attributes.eqNullSafe(F.lag(attributes).over(rep_window)))
        .filter(~F.col("same"))
        .select(
            "rep_id",
            F.row_number().over(rep_window).alias("version"),
            *REP_ATTRIBUTES,
            F.col("effective_date").alias("valid_from"),
            F.lead("effective_date").over(rep_window).alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def compute_point_in_time_commissions(
    transactions: DataFrame,
    products: DataFrame,
    revisions: DataFrame,
    plan: RatePlan = STANDARD_PLAN,
) -> DataFrame:
    """Compute each rep's commission at the tier in effect on the sale date and at the latest tier.

    Avoids a range join by unioning daily sales totals with the revisions and forward-filling the
    rate per rep. Sales with a null date sort before all revisions, so they count as uncovered.
    """
    daily_totals = compute_margin_totals(
        filter_closed_sales(transactions), products, ["rep_id", "date"]
    )
    rates = get_latest_daily_revisions(revisions).select(
        "rep_id",
        F.col("effective_date").alias("date"),
        plan.rate_of(F.col("tier")).alias("rate"),
    )
    is_sale = F.col("rate").isNull()
    rep_window = Window.partitionBy("rep_id").orderBy(
        F.asc_nulls_first("date"), is_sale
    )
    last_rate = F.last("rate", ignorenulls=True)
    running_window = rep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = rep_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_commission(rate_column: str):
        commission = F.col("gross_margin") * F.coalesce(
            rate_column, F.lit(plan.base_rate)
        )
        return sum_or_zero(commission).cast(COMMISSION)

    return (
        union_all([daily_totals, rates])
        .withColumns(
            {
                "rate_then": last_rate.over(running_window),
                "rate_latest": last_rate.over(unbounded_window),
            }
        )
        .filter(is_sale)
        .groupBy("rep_id")
        .agg(
            F.sum("sale_rows").alias("sales"),
            sum_or_zero(F.when(F.isnull("rate_then"), F.col("sale_rows"))).alias(
                "uncovered_sales"
            ),
            sum_commission("rate_then").alias("commission_then"),
            sum_commission("rate_latest").alias("commission_latest"),
        )
        .withColumn("overpaid", F.col("commission_latest") - F.col("commission_then"))
    )


def reps_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    as_of: str = "2024-12-31",
) -> DataFrame:
    """Upsert the rep revisions into the stored rep master and return it.

    If the rep master does not exist yet, it is initialized from the `sales_reps` table.
    """
    reps, revisions = read_inputs(spark, data_dir, "sales_reps", "rep_revisions")
    master = Lake(spark, lake_dir).table(REP_MASTER)
    if not master.exists():
        master.replace(reps)
    upsert_reps(master, revisions, as_of)
    return master.read()


def rep_history_versions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 rep dimension, with a validity period for each version."""
    versions = Lake(spark, lake_dir).table(REP_VERSIONS)
    versions.replace(build_scd2_reps(read_input(spark, data_dir, "rep_revisions")))
    return versions.read()


def commissions_as_of_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commissions at the tier as of each sale, and the overpayment if the latest tier were used."""
    tables = read_inputs(
        spark, data_dir, "sales_transactions", "products", "rep_revisions"
    )
    return as_doubles(compute_point_in_time_commissions(*tables))
