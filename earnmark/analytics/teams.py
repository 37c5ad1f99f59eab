"""Team rollups and manager overrides based on the reporting hierarchy."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import (
    COMMISSION,
    RATE,
    as_doubles,
    or_zero,
    ratio,
    sum_or_zero,
)
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.hierarchy import traverse_hierarchy
from earnmark.operators.joins import lookup
from earnmark.operators.totals import compute_rep_totals, sum_sales_per_rep
from earnmark.scratch import materialize
from earnmark.sources.datasets import read_input, read_inputs, read_sales_tables


def roll_up_teams(
    transactions: DataFrame, reps: DataFrame, reporting_lines: DataFrame
) -> DataFrame:
    """Compute the size, sales, quota and attainment of each rep's team.

    A team is the rep plus all direct and indirect reports, each counted once. If a rep has
    multiple quotas, the maximum is used.
    """
    quotas = reps.groupBy("rep_id").agg(F.max("quota").alias("quota"))
    members = materialize(
        reporting_lines.join(sum_sales_per_rep(transactions), "rep_id", "left")
        .join(quotas, "rep_id", "left")
        .select(
            "rep_id",
            "manager_id",
            F.lit(1).cast("long").alias("team_size"),
            # Extra precision prevents overflow while sums accumulate before a cycle is detected.
            or_zero("total_sales").cast("decimal(36,2)").alias("team_sales"),
            or_zero("quota").cast("decimal(36,0)").alias("team_quota"),
        )
    )
    own_sales = members.select("rep_id", F.col("team_sales").alias("own_sales"))
    return own_sales.join(
        traverse_hierarchy(members, ["team_size", "team_sales", "team_quota"]), "rep_id"
    ).select(
        "rep_id",
        "own_sales",
        "team_size",
        "team_sales",
        F.col("team_quota").cast("long"),
        ratio("team_sales", "team_quota").alias("team_attainment"),
    )


def compute_overrides(
    commissions: DataFrame,
    reps: DataFrame,
    reporting_lines: DataFrame,
    override_rates: Sequence[Decimal],
) -> DataFrame:
    """Compute the selling rep count, team commission and override per manager and `level`.

    `commissions` has one `total_commission` per rep. `override_rates` gives the fraction paid on top
    at each level, starting with the direct manager. If the hierarchy has a cycle, managers earn no
    override on their own sales and at most one per rep. Managers missing from `reps` still count
    as a level but are not paid.
    """
    chain_columns = [
        "rep_id",
        *(f"manager_{level}" for level in range(1, len(override_rates) + 1)),
    ]
    rep_chains = commissions.select("rep_id", "total_commission")
    for child_key, parent_key in zip(chain_columns, chain_columns[1:]):
        edges = reporting_lines.select(
            F.col("rep_id").alias(child_key), F.col("manager_id").alias(parent_key)
        )
        rep_chains = lookup(materialize(rep_chains), edges, [child_key])

    level = F.col("level")
    chain_ids = F.array(*chain_columns)
    override_rate = F.element_at(
        F.array(*(F.lit(rate).cast(RATE) for rate in override_rates)), level
    )
    return (
        rep_chains.select("*", F.posexplode(chain_ids).alias("level", "manager_id"))
        .filter(
            (level > 0)
            & (F.array_position(chain_ids, F.col("manager_id")) == level + 1)
        )
        .groupBy("manager_id", "level")
        .agg(
            F.count("*").alias("reps"),
            sum_or_zero("total_commission").cast(COMMISSION).alias("team_commission"),
        )
        .join(reps.select(F.col("rep_id").alias("manager_id")).distinct(), "manager_id")
        .withColumn("override", F.col("team_commission") * override_rate)
    )


def team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and quota through all levels of the reporting hierarchy."""
    tables = read_inputs(
        spark, data_dir, "sales_transactions", "sales_reps", "reporting_lines"
    )
    return as_doubles(roll_up_teams(*tables))


def reporting_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each rep's management chain to detect cycles and missing managers."""
    return traverse_hierarchy(read_input(spark, data_dir, "reporting_lines"))


def manager_overrides(
    spark: SparkSession,
    data_dir: str,
    override_rates: Sequence[float] = (0.1, 0.05, 0.02),
) -> DataFrame:
    """Compute manager overrides on their reports' commissions, three levels deep by default."""
    transactions, reps, products = read_sales_tables(spark, data_dir)
    reporting_lines = read_input(spark, data_dir, "reporting_lines")
    commissions = compute_rep_totals(filter_closed_sales(transactions), reps, products)
    decimal_rates = [Decimal(str(rate)) for rate in override_rates]
    return as_doubles(
        compute_overrides(commissions, reps, reporting_lines, decimal_rates)
    )
