"""Anomaly detection: rank reps by how far their sales behaviour deviates from their tier's."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import as_doubles, or_zero
from earnmark.functions.periods import in_month_close
from earnmark.functions.rates import STANDARD_PLAN
from earnmark.lake.layout import Lake
from earnmark.operators.changes import reverses_sale
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.joins import lookup, sparse_lookup
from earnmark.operators.ordered import rows_before, with_prefix_aggregates
from earnmark.operators.totals import compute_rep_totals
from earnmark.scratch import materialize
from earnmark.sources.datasets import read_input, read_sales_tables

BEHAVIOUR_BASELINES = "models/behaviour_norms"
RATES = ("period_end_share", "refund_rate", "cancellation_rate")
SIGNALS = ("deal_size", *RATES)


def compute_behaviour_signals(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute each rep's count of closed `sales` and the mean of each signal over those sales.

    `deal_size` is ln(amount) minus the product's mean ln(amount). The rates are the fractions of sales
    booked during month-end close, with a negative amount, and later deleted or reopened.
    """
    sales = (
        filter_closed_sales(transactions)
        .dropna(subset=["rep_id"])
        .withColumn("size", F.log("amount"))
    )
    product_means = materialize(
        sales.groupBy("product_id").agg(F.avg("size").alias("usual_size"))
    )
    reversal_flags = changes.groupBy("txn_id").agg(
        F.max_by(reverses_sale(), "change_id").alias("undone")
    )
    reversals = materialize(reversal_flags.filter("undone"))
    rate_conditions = {
        "period_end_share": in_month_close("date"),
        "refund_rate": F.col("amount") < 0,
        "cancellation_rate": F.col("undone"),
    }
    size_residual = F.col("size") - F.col("usual_size")
    return (
        lookup(
            sparse_lookup(sales, reversals, ["txn_id"]),
            product_means,
            ["product_id"],
            skew_from=sales,
        )
        .groupBy("rep_id")
        .agg(
            F.count("*").alias("sales"),
            or_zero(F.avg(size_residual)).alias("deal_size"),
            F.var_samp(size_residual).alias("size_variance"),
            *(
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in rate_conditions.items()
            ),
        )
    )


def fit_peer_baselines(behaviour: DataFrame) -> DataFrame:
    """Estimate each signal's mean and between-rep variance, net of sampling noise, per `peer_rate`."""
    agg_exprs = [or_zero(F.avg("size_variance")).alias("size_noise")]
    for name in SIGNALS:
        within_variance = (
            F.avg(name) * (1 - F.avg(name)) if name in RATES else F.avg("size_variance")
        )
        between_variance = F.var_pop(name) - or_zero(within_variance) * F.avg(
            1 / F.col("sales")
        )
        agg_exprs.append(F.avg(name).alias(f"{name}_mean"))
        agg_exprs.append(
            F.greatest(between_variance, F.lit(0.0)).alias(f"{name}_variance")
        )
    return behaviour.groupBy("peer_rate").agg(*agg_exprs)


def _z_score(name: str) -> Column:
    """Return a signal's z-score, adjusted for the higher sampling variance of reps with few sales.

    Deal size is scored two-sided. Rates are one-sided, since a below-average rate is not a concern.
    """
    value, mean = F.col(name), F.col(f"{name}_mean")
    # Estimate variance at the midpoint of the rep and peer rates so one rare event cannot inflate the score.
    midpoint = (value + mean) / 2
    within_variance = (
        midpoint * (1 - midpoint) if name in RATES else F.col("size_noise")
    )
    variance = F.col(f"{name}_variance") + within_variance / F.col("sales")
    deviation = F.greatest(value - mean, F.lit(0.0)) if name in RATES else value - mean
    return F.round(or_zero(F.try_divide(deviation, F.sqrt(variance))), 6)


def rank_anomalous_reps(behaviour: DataFrame, baselines: DataFrame) -> DataFrame:
    """Rank reps by the Mahalanobis distance of their z-scores and report each rep's strongest signal.

    This avoids double-counting correlated signals and gives unusual combinations a higher score.
    """
    z_scores = {f"{name}_z": _z_score(name) for name in SIGNALS}
    standardized = lookup(behaviour, baselines, ["peer_rate"], "inner").withColumns(
        z_scores
    )
    cross_terms = [
        F.col(left) * F.col(right) for left in z_scores for right in z_scores
    ]
    moments = standardized.agg(*(or_zero(F.avg(term)) for term in cross_terms)).first()
    # The ridge term keeps the matrix invertible when a signal has zero variance.
    covariance = np.reshape(tuple(moments), (len(SIGNALS), -1)) + 0.25 * np.eye(
        len(SIGNALS)
    )
    weights = np.linalg.inv(covariance).ravel().tolist()
    distance = F.sqrt(sum(term * weight for term, weight in zip(cross_terms, weights)))
    strongest_signal = F.greatest(
        *(
            F.struct(F.abs(f"{name}_z").alias("z"), F.lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    scored = standardized.select(
        *behaviour.drop("size_variance", "peer_rate").columns,
        strongest_signal["name"].alias("main_signal"),
        F.round(distance, 4).alias("anomaly_score"),
    )
    ranked = with_prefix_aggregates(
        scored, [], [F.desc("anomaly_score"), "rep_id"], position=rows_before()
    )
    return ranked.withColumn("position", F.col("position") + 1)


def detect_anomalous_reps(
    transactions: DataFrame,
    changes: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    lake: Lake,
) -> DataFrame:
    """Fit and store a peer baseline per commission rate, then rank all reps against their baseline.

    The output includes each rep's total commission to show the financial exposure.
    """
    rates = reps.groupBy("rep_id").agg(
        F.max(STANDARD_PLAN.rate_of(F.col("tier"))).alias("peer_rate")
    )
    totals = compute_rep_totals(
        filter_closed_sales(transactions), reps, products
    ).select("rep_id", "total_commission")
    behaviour = materialize(
        compute_behaviour_signals(transactions, changes)
        .join(totals, "rep_id")
        .join(rates, "rep_id", "left")
        .withColumn(
            "peer_rate", F.coalesce("peer_rate", F.lit(STANDARD_PLAN.base_rate))
        )
    )
    baselines_table = lake.table(BEHAVIOUR_BASELINES)
    baselines_table.replace(fit_peer_baselines(behaviour))
    return rank_anomalous_reps(behaviour, baselines_table.read())


def rep_anomaly_model(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rank reps by anomalies in deal size, month-end concentration, refunds and cancellations."""
    transactions, reps, products = read_sales_tables(spark, data_dir)
    changes = read_input(spark, data_dir, "txn_changes")
    return as_doubles(
        detect_anomalous_reps(
            transactions, changes, reps, products, Lake(spark, lake_dir)
        )
    )
