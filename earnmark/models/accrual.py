"""Expected commission on open deals, weighted by win probability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import as_doubles, sum_or_zero
from earnmark.functions.periods import month_of
from earnmark.lake.layout import Lake
from earnmark.models.closing import (
    build_deal_features,
    get_earliest_pending_rows,
    score_deals,
    train_close_model,
)
from earnmark.models.scorecard import TRAINING_END
from earnmark.operators.changes import apply_changes
from earnmark.operators.enrich import PENDING, with_decimal_amount
from earnmark.operators.totals import compute_rep_totals
from earnmark.scratch import materialize
from earnmark.sources.datasets import read_input, read_sales_tables


def compute_expected_commission(
    transactions: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    predictions: DataFrame,
) -> DataFrame:
    """Estimate the commission per region and month once all deals in `predictions` are won or lost.

    `predictions` has one `win_probability` per `txn_id`. `potential_commission` is the payout if all
    deals are won. `deviation` is the standard deviation of the outcome around `expected_commission`,
    assuming the probabilities are accurate and the deals are independent.
    """
    deals = materialize(
        with_decimal_amount(get_earliest_pending_rows(transactions))
        .join(predictions.select("txn_id", "win_probability"), "txn_id")
        .withColumn("month", month_of("date"))
    )
    win_prob = F.col("win_probability")
    commission = F.col("total_commission")
    return (
        compute_rep_totals(
            deals, reps, products, ["region", "month", "txn_id", "win_probability"]
        )
        .groupBy("region", "month")
        .agg(
            F.count("*").alias("deals"),
            F.sum(win_prob).alias("expected_wins"),
            sum_or_zero(commission).alias("potential_commission"),
            sum_or_zero(win_prob * commission).alias("expected_commission"),
            F.sqrt(
                sum_or_zero(win_prob * (1 - win_prob) * commission * commission)
            ).alias("deviation"),
        )
    )


def commission_due_forecast(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    training_end: str = TRAINING_END,
    as_of: str | None = None,
) -> DataFrame:
    """Forecast the commission due on recent pending deals once they close, with its uncertainty.

    Covers deals dated on or after `training_end`, using their state at the end of the day `as_of`
    (by default, after the full change feed). Deals opened by the feed are included and deals closed
    by it are excluded.
    """
    transactions, reps, products = read_sales_tables(spark, data_dir)
    changes = read_input(spark, data_dir, "txn_changes")
    in_forecast_period = F.col("date") >= training_end
    if as_of:
        changes = changes.filter(F.col("changed_at").cast("date") <= as_of)
        in_forecast_period &= F.col("date") <= as_of
    train_features = build_deal_features(transactions, reps, products).filter(
        F.col("date") < training_end
    )
    model = train_close_model(train_features, changes, Lake(spark, lake_dir))
    open_deals = materialize(
        apply_changes(transactions, changes).filter(
            in_forecast_period & (F.col("status") == PENDING)
        )
    )
    predictions = score_deals(build_deal_features(open_deals, reps, products), model)
    return as_doubles(
        compute_expected_commission(open_deals, reps, products, predictions)
    )
