"""Settlement: pay each rep's outstanding commission exactly once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earnmark.audits.payouts import deduplicate_payouts
from earnmark.functions.money import SALES_TOTAL, as_doubles, sum_or_zero, round_to_cent
from earnmark.history.deals import merge_changes
from earnmark.lake.layout import Lake
from earnmark.operators.frames import union_all
from earnmark.plans.ingest import land_bronze
from earnmark.plans.medallion import new_run_id
from earnmark.plans.quality import validate_silver
from earnmark.plans.transform import write_gold, write_silver
from earnmark.scratch import materialize, scratch_scope
from earnmark.sources.datasets import read_sources, read_inputs, get_sales_sources

PAYMENT_LEDGER = "payroll/payments"
HELD_REPS = "payroll/held"

_LEDGER_SCHEMA = (
    f"rep_id string, payment {SALES_TOTAL}, run_id string, paid_at timestamp"
)


def sum_payouts_per_rep(payouts: DataFrame) -> DataFrame:
    """Sum deduplicated payroll payouts as `paid_before` for each rep id, including null."""
    return (
        deduplicate_payouts(payouts)
        .groupBy("rep_id")
        .agg(F.sum("paid_amount").alias("paid_before"))
    )


def get_layer_versions(lake: Lake) -> list[int]:
    """Return the Bronze, Silver and Gold table versions. A write to any of them changes the list."""
    return [table.version() for table in (*lake.bronze, lake.silver, lake.gold)]


def compute_rep_balances(
    gold_df: DataFrame, reps: DataFrame, paid: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Compute `earned` commission, payroll's `paid_before`, the ledger's `payment` and `balance` per rep id.

    `paid` comes from `sum_payouts_per_rep`. `identified` is true when exactly one rep row has the id,
    so the payee is unambiguous.
    """
    entry_dfs = [
        gold_df.select("rep_id", "total_commission"),
        paid.select("rep_id", "paid_before"),
        ledger_df.select("rep_id", "payment"),
        reps.select("rep_id", F.lit(True).alias("on_roster")),
    ]
    return (
        union_all(entry_dfs)
        .groupBy("rep_id")
        .agg(
            round_to_cent(sum_or_zero("total_commission")).alias("earned"),
            sum_or_zero("paid_before").cast(SALES_TOTAL).alias("paid_before"),
            sum_or_zero("payment").cast(SALES_TOTAL).alias("payment"),
            (F.count("on_roster") == 1).alias("identified"),
            (F.count("*") > F.count("on_roster")).alias("active"),
        )
        .filter("active")
        .withColumn(
            "balance",
            (F.col("earned") - F.col("paid_before") - F.col("payment")).cast(
                SALES_TOTAL
            ),
        )
        .drop("active")
    )


@scratch_scope()
def settle(
    lake: Lake,
    payouts: DataFrame,
    changes: DataFrame | None = None,
    stop_on_failed_checks: bool = True,
    rules: DataFrame | None = None,
    *,
    paid: DataFrame | None = None,
    settled_versions: list[int] | None = None,
) -> dict[str, int | str]:
    """Merge changes into Bronze, rebuild and validate Silver, then pay all outstanding balances.

    Payments are appended to the ledger atomically and count as paid once committed, so reruns are
    idempotent and one of two concurrent runs fails. Overpayments are not clawed back. Rep ids that
    are not `identified` are put on hold and recorded with their balances.

    A job that settles repeatedly can pass `paid`, a materialized `sum_payouts_per_rep(payouts)`, and
    `settled_versions`, the result of `get_layer_versions` after its last settlement. If the versions
    still match after the merge, Silver and Gold are up to date and are not rebuilt. Validation always runs.
    """
    changed_deal_count = 0 if changes is None else merge_changes(changes, lake)
    transactions, reps, products = read_sources(*lake.bronze)
    if get_layer_versions(lake) == settled_versions:
        validate_silver(lake, stop_on_failed_checks, rules)
    else:
        write_silver(transactions, reps, products, lake)
        write_gold(validate_silver(lake, stop_on_failed_checks, rules), lake)

    paid = sum_payouts_per_rep(payouts) if paid is None else paid
    ledger = lake.table(PAYMENT_LEDGER)
    run_id = new_run_id()
    ledger.create_if_absent(StructType.fromDDL(_LEDGER_SCHEMA))
    version = ledger.version()
    balances_df = materialize(
        compute_rep_balances(lake.gold.read(), reps, paid, ledger.read(version))
    )
    held_count = lake.table(HELD_REPS).replace(
        balances_df.filter(~F.col("identified")).drop("identified")
    )
    payments_df = balances_df.filter(
        F.col("identified") & (F.col("balance") > 0)
    ).select(
        "rep_id",
        F.col("balance").alias("payment"),
        F.lit(run_id).alias("run_id"),
        F.current_timestamp().alias("paid_at"),
    )
    return {
        "run_id": run_id,
        "deals_moved": changed_deal_count,
        "reps_held": held_count,
        "reps_paid": ledger.append(payments_df, onto=version),
    }


def _settlement_action() -> Column:
    return (
        F.when(~F.col("identified"), "hold")
        .when(F.col("earned") > F.col("paid_before"), "pay")
        .otherwise("none")
    )


def payroll_settlement_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Ingest the sources, settle `runs` times and return each rep's balance. Failed checks only warn."""
    changes, payouts = read_inputs(spark, data_dir, "txn_changes", "payouts")
    lake = Lake(spark, lake_dir)
    land_bronze(get_sales_sources(spark, data_dir), lake)
    paid = materialize(sum_payouts_per_rep(payouts))
    versions = None
    for _ in range(runs):
        settle(
            lake,
            payouts,
            changes,
            stop_on_failed_checks=False,
            paid=paid,
            settled_versions=versions,
        )
        versions = get_layer_versions(lake)
    balances_df = compute_rep_balances(
        lake.gold.read(),
        lake.bronze.reps.read(),
        paid,
        lake.table(PAYMENT_LEDGER).read(),
    )
    return as_doubles(
        balances_df.select(
            "rep_id",
            "earned",
            "paid_before",
            _settlement_action().alias("action"),
            "payment",
            "balance",
        )
    )
