"""Model deal size with additive rep and product effects: ln(amount) = mean + rep + product.

There is one coefficient per rep and per product, too many to hold in a single process, so the
coefficients are fitted as distributed DataFrames.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.errors import ConvergenceError
from earnmark.functions.money import or_zero
from earnmark.lake.layout import Lake
from earnmark.models.scorecard import TRAINING_END, record_score
from earnmark.operators.bipartite import BipartiteGraph, packed_graph
from earnmark.operators.enrich import CLOSED
from earnmark.operators.frames import records_to_df, union_all
from earnmark.operators.joins import lookup
from earnmark.operators.sizing import bounded_task_size
from earnmark.scratch import materialize, materialize_with_metrics, scratch_scope
from earnmark.session import parquet_compression
from earnmark.sources.datasets import read_input

AMOUNT_MODEL = "models/expected_amount"
EXPECTED_AMOUNTS = "gold/expected_amounts"
MAX_ITERATIONS = 500


def fit_effects(transactions: DataFrame, penalty: float, tolerance: float) -> DataFrame:
    """Fit a ridge regression of ln(amount) on rep and product, using closed sales with positive amounts.

    Returns `kind`, `key_value`, `sales` and `effect` for each 'rep' and 'product', and one 'mean'
    row whose effect is the mean of ln(amount). Each effect is within `tolerance` of the exact
    minimiser of the squared errors plus `penalty` times the squared effects.

    Given the rep effects, the optimal product effects are a grouped sum. Substituting them leaves a
    positive definite system in the reps alone, which conjugate gradients solves in a few iterations.
    """
    is_valid = (F.col("status") == CLOSED) & (F.col("amount") > 0)
    keys = ["rep_id", "product_id"]
    with bounded_task_size(transactions), parquet_compression(
        transactions.sparkSession
    ):
        pair_stats, metrics = materialize_with_metrics(
            transactions.filter(is_valid)
            .groupBy(*keys)
            .agg(F.count("*").alias("n"), F.sum(F.log("amount")).alias("log_sum")),
            mean=F.try_divide(F.sum("log_sum"), F.sum("n")),
        )
    centred_log_sum = F.col("log_sum") - F.col("n") * F.lit(metrics["mean"])
    pair_stats = pair_stats.dropna(subset=keys)
    rep_sums, product_sums = (
        pair_stats.groupBy(key).agg(
            F.sum("n").alias("sales"), F.sum(centred_log_sum).alias("target")
        )
        for key in keys
    )
    with packed_graph(pair_stats, keys, "n") as graph:
        product_sums = materialize(product_sums)
        rep_effects = _solve_rep_effects(
            graph, rep_sums, product_sums, penalty, tolerance
        )
        effect = (F.col("target") - F.col("explained")) / (F.col("sales") + penalty)
        product_effects = _with_other_side_effects(
            graph, product_sums, rep_effects.drop("sales"), penalty
        )
        product_effects = materialize(product_effects.withColumn("effect", effect))
    labelled_effects = [
        effects.select(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("key_value"),
            "sales",
            "effect",
        )
        for kind, effects in (("rep", rep_effects), ("product", product_effects))
    ]
    mean_row = {"kind": "mean", "effect": metrics["mean"]}
    return union_all(
        [
            *labelled_effects,
            records_to_df(
                pair_stats.sparkSession, [mean_row], "kind string, effect double"
            ),
        ]
    )


def _with_other_side_effects(
    graph: BipartiteGraph, nodes: DataFrame, effects: DataFrame, penalty: float
) -> DataFrame:
    """Add `explained`, the sales-weighted sum of neighbour effects, to `nodes` (keyed by its first column).

    If `effects` is on the same side of the graph as `nodes`, first ridge-fit the neighbour effects to it with `penalty`.
    """
    key = nodes.columns[0]

    def sum_effects(
        node: np.ndarray, n: np.ndarray, effect: np.ndarray
    ) -> list[np.ndarray]:
        return [np.bincount(node, n * effect)]

    def fit_neighbour_effects(
        node: np.ndarray, n: np.ndarray, effect: np.ndarray
    ) -> np.ndarray:
        return np.bincount(node, n * effect) / (np.bincount(node, n) + penalty)

    if key in effects.columns:
        explained = graph.round_trip(
            key, effects, fit_neighbour_effects, sum_effects, "explained double"
        )
    else:
        explained = graph.gather(key, effects, sum_effects, "explained double")
    # Use a sort-merge join: a broadcast would send all reps or products through the driver on every iteration.
    return nodes.hint("merge").join(explained, key)


def _solve_rep_effects(
    graph: BipartiteGraph,
    rep_sums: DataFrame,
    product_sums: DataFrame,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Return each rep's `sales` and `effect`, solved by conjugate gradients from both sides' `target` sums."""
    product_effects = product_sums.select(
        "product_id", (F.col("target") / (F.col("sales") + penalty)).alias("effect")
    )
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    preconditioned_residual = residual / (F.col("sales") + penalty)
    # The system is diagonally dominant by `penalty`, so residual / penalty bounds every error. The
    # second term only allows for floating-point error in very long sums.
    is_unconverged = F.abs(residual) > penalty * tolerance + F.col("sales") * 1e-12
    state = materialize(
        _with_other_side_effects(graph, rep_sums, product_effects, penalty).select(
            "rep_id",
            "sales",
            F.lit(0.0).alias("solution"),
            (F.col("target") - F.col("explained")).alias("residual"),
            F.lit(0.0).alias("direction"),
        )
    )
    prev_norm_sq = float("inf")
    for _ in range(MAX_ITERATIONS):
        norm_sq, num_unconverged = state.agg(
            F.sum(residual * preconditioned_residual), F.count_if(is_unconverged)
        ).first()
        if not num_unconverged:
            break
        state = state.withColumn(
            "direction", preconditioned_residual + direction * (norm_sq / prev_norm_sq)
        )
        diagonal_term = direction * (F.col("sales") + penalty)
        state, metrics = materialize_with_metrics(
            _with_other_side_effects(
                graph, state, state.select("rep_id", "direction"), penalty
            ).select(
                *state.columns, (diagonal_term - F.col("explained")).alias("image")
            ),
            curvature=F.sum(direction * matvec),
        )
        step_size = norm_sq / metrics["curvature"]
        updates = {
            "solution": F.col("solution") + direction * step_size,
            "residual": residual - matvec * step_size,
        }
        state = state.withColumns(updates).drop("image")
        prev_norm_sq = norm_sq
    else:
        raise ConvergenceError(
            f"price effects are not within {tolerance} after {MAX_ITERATIONS} passes"
        )
    return state.select("rep_id", "sales", F.col("solution").alias("effect"))


def predict_amounts(sales: DataFrame, effects: DataFrame) -> DataFrame:
    """Add `expected_amount`. Null or unseen reps and products get an effect of zero (the average)."""
    scored = sales
    for kind in ("rep", "product"):
        effect_lookup = effects.filter(F.col("kind") == kind).select(
            F.col("key_value").alias(f"{kind}_id"),
            F.col("effect").alias(f"{kind}_effect"),
        )
        scored = lookup(scored, effect_lookup, [f"{kind}_id"], skew_from=sales)
    mean = effects.filter(F.col("kind") == "mean").select("effect").scalar()
    expected = F.exp(mean + or_zero("rep_effect") + or_zero("product_effect"))
    return scored.select(*sales.columns, expected.alias("expected_amount"))


@scratch_scope()
def learn_expected_amounts(
    transactions: DataFrame,
    lake: Lake,
    training_end: str,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Fit on the sales before `training_end`, store the model, and score the later sales with it."""
    model_table = lake.table(AMOUNT_MODEL)
    scores_table = lake.table(EXPECTED_AMOUNTS)
    training = transactions.filter(F.col("date") < training_end)
    model_table.replace(fit_effects(training, penalty, tolerance))

    effects = model_table.read()
    holdout = transactions.filter(
        (F.col("status") == CLOSED) & (F.col("date") >= training_end)
    )
    sales = holdout.select("txn_id", "rep_id", "product_id", "date", "amount")
    with bounded_task_size(transactions), parquet_compression(lake.spark):
        scores_table.replace(predict_amounts(sales, effects))

    mean = effects.filter(F.col("kind") == "mean").first().effect
    errors = (
        F.abs(F.log("amount") - prediction)
        for prediction in (F.log("expected_amount"), F.lit(mean))
    )
    metrics = (
        scores_table.read()
        .filter(F.col("amount") > 0)
        .agg(*map(F.avg, errors), F.count("*"))
        .first()
    )
    record_score(lake, "expected_amount", "mean absolute log error", *metrics)
    return scores_table.read()


def rep_price_effects(
    spark: SparkSession, data_dir: str, penalty: float = 10, tolerance: float = 0.004
) -> DataFrame:
    """Compute rep and product price indices, each controlling for the other. Above 1 means larger deals."""
    transactions = read_input(spark, data_dir, "sales_transactions")
    effects = fit_effects(
        transactions.dropna(subset=["rep_id", "product_id"]), penalty, tolerance
    )
    return effects.filter(F.col("kind") != "mean").select(
        "kind", "key_value", "sales", F.exp("effect").alias("price_index")
    )


def expected_amount_model(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    training_end: str = TRAINING_END,
    penalty: float = 3,
    tolerance: float = 0.02,
) -> DataFrame:
    """Predict the amount of each recent sale, for imputing missing amounts and flagging outliers.

    Every effect is fitted to within `tolerance` on the log scale, or the job fails.
    """
    transactions = read_input(spark, data_dir, "sales_transactions")
    return learn_expected_amounts(
        transactions, Lake(spark, lake_dir), training_end, penalty, tolerance
    )
