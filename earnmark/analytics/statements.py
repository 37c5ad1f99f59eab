"""Monthly commission statements and recoverable draw calculations."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import SALES_TOTAL, as_doubles, or_zero
from earnmark.functions.periods import month_of
from earnmark.lake.layout import Lake, replace_tables
from earnmark.operators.enrich import filter_closed_sales, enrich_sales
from earnmark.operators.totals import compute_rep_totals
from earnmark.sources.datasets import read_sales_tables

STATEMENTS = "gold/statements"
UNPAYABLE_SALES = "quarantine/unpayable_sales"


def build_statements(
    transactions: DataFrame, reps: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one statement per rep for each month with closed sales.

    Only the year-to-date commission is rounded, and `payable` is its change since the previous
    statement. This avoids accumulating rounding errors, so payments sum exactly to the annual total.
    """
    sales = filter_closed_sales(transactions).dropna(subset=["rep_id", "date"])
    monthly_totals = compute_rep_totals(
        sales.withColumn("month", month_of("date")), reps, products, ["month"]
    )
    ytd_window = Window.partitionBy("rep_id", "year").orderBy("month")
    ytd_commission = F.sum(or_zero("total_commission")).over(ytd_window)
    previous_ytd = or_zero(F.lag("ytd_commission").over(ytd_window))
    return (
        monthly_totals.withColumn("year", F.year("month"))
        .withColumn("ytd_commission", F.bround(ytd_commission, 2))
        .select(
            "rep_id",
            "month",
            "num_transactions",
            or_zero("total_sales").alias("total_sales"),
            "ytd_commission",
            (F.col("ytd_commission") - previous_ytd).alias("payable"),
        )
    )


def write_statements(
    transactions: DataFrame, reps: DataFrame, products: DataFrame, lake: Lake
) -> dict[str, int]:
    """Write statements partitioned by month and quarantine sales with a null rep or date."""
    statements = build_statements(transactions, reps, products)
    unpayable = transactions.filter(F.col("rep_id").isNull() | F.col("date").isNull())
    return replace_tables(
        (lake.monthly(STATEMENTS), statements.hint("rebalance", "month")),
        (lake.table(UNPAYABLE_SALES), enrich_sales(unpayable, reps, products)),
    )


def apply_draw(statements: DataFrame, reps: DataFrame, draw: Decimal) -> DataFrame:
    """Apply a monthly minimum of `draw` to each known rep, from their first to last statement.

    Earnings below the draw are topped up with an `advance`, recovered from later earnings above it.
    The outstanding `balance` is floored at 0, so a surplus does not offset future shortfalls. It is
    computed without iteration as the cumulative shortfall minus its running minimum (at most 0).
    """
    rep_window = Window.partitionBy("rep_id").orderBy("month")
    covered_until = F.coalesce(
        F.add_months(F.lead("month").over(rep_window), -1), "month"
    )
    covered_months = F.sequence("month", "covered_until", F.expr("INTERVAL 1 MONTH"))
    earned = F.when(F.col("covered") == F.col("month"), F.col("payable")).otherwise(0)
    monthly_earnings = (
        statements.join(reps.select("rep_id").distinct(), "rep_id")
        .withColumn("covered_until", covered_until)
        .withColumn("covered", F.explode(covered_months))
        .select(
            "rep_id",
            F.col("covered").alias("month"),
            earned.cast(SALES_TOTAL).alias("earned"),
        )
    )
    min_shortfall = F.least(F.min("shortfall").over(rep_window), F.lit(0))
    balance_change = F.col("lent")
    return (
        monthly_earnings.withColumn(
            "shortfall", F.sum(F.lit(draw) - F.col("earned")).over(rep_window)
        )
        .withColumn("balance", (F.col("shortfall") - min_shortfall).cast(SALES_TOTAL))
        .withColumn(
            "lent", F.col("balance") - or_zero(F.lag("balance").over(rep_window))
        )
        .select(
            *monthly_earnings.columns,
            F.greatest(balance_change, F.lit(0)).alias("advance"),
            F.greatest(-balance_change, F.lit(0)).alias("recovered"),
            (F.col("earned") + balance_change).alias("paid"),
            "balance",
        )
    )


def monthly_statements(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return each rep's monthly pay statement with year-to-date commission."""
    lake = Lake(spark, lake_dir)
    write_statements(*read_sales_tables(spark, data_dir), lake)
    return as_doubles(lake.monthly(STATEMENTS).read())


def draw_balances(spark: SparkSession, data_dir: str, draw: float = 200) -> DataFrame:
    """Return each rep's monthly pay and outstanding balance under a recoverable draw."""
    transactions, reps, products = read_sales_tables(spark, data_dir)
    statements = build_statements(transactions, reps, products)
    return as_doubles(apply_draw(statements, reps, Decimal(str(draw))))
