"""Predict the win probability of pending deals."""

import logging
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark import files
from earnmark.functions.money import or_zero
from earnmark.functions.text import normalize_text
from earnmark.lake.layout import Lake
from earnmark.models.scorecard import TRAINING_END, record_score
from earnmark.operators.changes import is_delete
from earnmark.operators.enrich import CLOSED, PENDING, filter_pending_deals
from earnmark.operators.joins import lookup
from earnmark.scratch import materialize, materialize_with_metrics, scratch_scope
from earnmark.sources.datasets import read_input, read_sales_tables

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100
CLOSE_MODELS = "models/deal_close"
WIN_PROBABILITIES = "gold/win_probabilities"
FEATURES = ["log_amount", "no_amount", "margin", "tier", "region", "category"]


def get_earliest_pending_rows(transactions: DataFrame) -> DataFrame:
    """Return the earliest row of each pending deal, ignoring rows with a null id or date."""
    return (
        transactions.filter(F.col("status") == PENDING)
        .dropna(subset=["txn_id", "date"])
        .groupBy("txn_id")
        .agg(F.min(F.struct("date", "amount", "rep_id", "product_id")).alias("first"))
        .select("txn_id", "first.*")
    )


def build_deal_features(
    transactions: DataFrame, reps: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one feature row per pending deal from its earliest dated row."""
    deals = get_earliest_pending_rows(transactions)
    pending = filter_pending_deals(transactions)
    rep_features = reps.groupBy("rep_id").agg(
        F.max(normalize_text("tier")).alias("tier"),
        F.max(normalize_text("region")).alias("region"),
    )
    valid_margin = F.when(F.col("margin_pct").between(0, 1), F.col("margin_pct"))
    product_features = products.groupBy("product_id").agg(
        F.max(normalize_text("category")).alias("category"),
        F.min(valid_margin).alias("margin"),
    )
    deals_with_reps = lookup(deals, rep_features, ["rep_id"], skew_from=pending)
    derived_features = {
        "log_amount": or_zero(F.log("amount")),
        "no_amount": F.isnull(F.log("amount")),
        "margin": or_zero("margin"),
    }
    return (
        lookup(deals_with_reps, product_features, ["product_id"], skew_from=pending)
        .withColumns(derived_features)
        .select("txn_id", "date", *FEATURES)
    )


def deal_outcomes(changes: DataFrame) -> DataFrame:
    """Label deals by their latest change: `won` is 1 if closed, 0 if deleted. Drop all other deals."""
    won = F.when(is_delete(), 0.0).when(F.col("status") == CLOSED, 1.0)
    return (
        changes.groupBy("txn_id").agg(F.max_by(won, "change_id").alias("won")).dropna()
    )


def _join_outcomes(deals: DataFrame, changes: DataFrame) -> tuple[DataFrame, dict]:
    return materialize_with_metrics(
        deals.join(deal_outcomes(changes), "txn_id"),
        rows=F.count("*"),
        has_both=F.min("won") < F.max("won"),
    )


def train_close_model(
    deals: DataFrame,
    changes: DataFrame,
    lake: Lake,
    max_iterations: int = MAX_ITERATIONS,
) -> str | None:
    """Fit and save a logistic regression. Return its path, or None if either label class is missing.

    Feature hashing keeps the model size fixed and handles unseen categorical values.
    If the fit has not converged after `max_iterations`, log a warning and save it anyway.
    """
    labelled_deals, metrics = _join_outcomes(deals, changes)
    if not metrics["has_both"]:
        return None
    stages = [
        FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=4096),
        LogisticRegression(
            labelCol="won", regParam=0.001, maxIter=max_iterations, tol=1e-5
        ),
    ]
    model_path = files.join(lake.root, CLOSE_MODELS, uuid.uuid4().hex)
    model = Pipeline(stages=stages).fit(labelled_deals)
    if model.stages[-1].summary.totalIterations >= max_iterations:
        log.warning(
            "the closing model had not converged after %d iterations", max_iterations
        )
    model.save(model_path)
    return model_path


def score_deals(deals: DataFrame, model_path: str | None) -> DataFrame:
    """Predict each deal's `win_probability` with a saved model, defaulting to 0.5 if there is none."""
    probability = F.lit(0.5)
    if model_path:
        deals = PipelineModel.load(model_path).transform(deals)
        probability = vector_to_array(F.col("probability"))[1]
    return deals.select("txn_id", "date", probability.alias("win_probability"))


@scratch_scope()
def learn_deal_closing(
    transactions: DataFrame,
    changes: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    lake: Lake,
    training_end: str,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train on data available before `training_end` and score the deals dated on or after it.

    Later changes are used only to evaluate the predictions by area under the ROC curve.
    """
    deals = materialize(build_deal_features(transactions, reps, products))
    is_training = F.col("date") < training_end
    training_changes = changes.filter(F.col("changed_at") < training_end)
    model_path = train_close_model(
        deals.filter(is_training), training_changes, lake, max_iterations
    )
    scores_table = lake.table(WIN_PROBABILITIES)
    scores_table.replace(
        score_deals(deals.filter(~is_training), model_path).withColumn(
            "model", F.lit(model_path or "")
        )
    )

    labelled_scores, metrics = _join_outcomes(scores_table.read(), changes)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="win_probability", labelCol="won"
    )
    auc = evaluator.evaluate(labelled_scores) if metrics["has_both"] else None
    record_score(lake, "deal_close", "area under ROC", auc, 0.5, metrics["rows"])
    return scores_table.read().drop("model")


def deal_close_model(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    training_end: str = TRAINING_END,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the win probability of each recent pending deal, for forecasting upcoming commission."""
    transactions, reps, products = read_sales_tables(spark, data_dir)
    changes = read_input(spark, data_dir, "txn_changes")
    lake = Lake(spark, lake_dir)
    return learn_deal_closing(
        transactions, changes, reps, products, lake, training_end, max_iterations
    )
