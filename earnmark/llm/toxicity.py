"""Train the toxicity classifier on labelled documents and score a corpus with it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnmark.llm.batches import add_batched_columns
from earnmark.llm.steps import (
    TEXT_KEY,
    materialize_step,
    materialize_step_with_metrics,
    text_key,
    unique_column_name,
)
from earnmark.llm.toxicity_model import NetworkSettings, ToxicityModel, fit


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether a row's `doc_id` hashes to the held-out fold; false for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0,
        F.lit(False),
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 3000,
    bytes_per_label: int = 10 << 20,
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityModel:
    """Fit the classifier on a bounded sample of the documents whose `toxic` label is 0 or 1.

    For each label, the sample contains at most `texts_per_label` distinct full texts and
    `bytes_per_label` bytes. Sampling is by text hash, so it is deterministic. Scores are corrected
    for the different sampling rates of the two classes. Rows missing an id, text or label are
    ignored, and a text with conflicting labels is treated as toxic.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    )
    doc_sizes = docs.select("doc_id", text_key(), F.octet_length("text").alias("bytes"))
    labelled = doc_sizes.filter(F.col("bytes").between(1, bytes_per_label)).join(
        valid_labels, "doc_id"
    )
    deduplicated, class_counts = materialize_step_with_metrics(
        labelled.groupBy(TEXT_KEY, "bytes").agg(F.max("toxic").alias("toxic")),
        clean=F.count_if(F.col("toxic") == 0),
        toxic=F.count_if(F.col("toxic") == 1),
    )
    # Hashes are uniformly distributed, so the lowest few thousand per label fall in a known, bounded range.
    class_count = F.when(F.col("toxic") == 1, class_counts["toxic"]).otherwise(
        class_counts["clean"]
    )
    expected_rank = (F.col(TEXT_KEY) / 2.0**64 + 0.5) * class_count
    label_window = Window.partitionBy("toxic").orderBy(TEXT_KEY)
    sampled_keys = materialize_step(
        deduplicated.filter(expected_rank <= 1.2 * texts_per_label + 100)
        .withColumn("turn", F.row_number().over(label_window))
        .filter(F.col("turn") <= texts_per_label)
        .withColumn("running_bytes", F.sum("bytes").over(label_window))
        .filter(F.col("running_bytes") <= bytes_per_label)
        .select(TEXT_KEY, "toxic")
    )
    sampled_texts = docs.select("text", text_key()).join(
        F.broadcast(sampled_keys), TEXT_KEY
    )
    sample = sampled_texts.distinct().toArrow().sort_by(TEXT_KEY)
    is_toxic = sample["toxic"].to_numpy() == 1
    odds_ratio = (
        (class_counts["toxic"] + 1)
        / (class_counts["clean"] + 1)
        * (sum(~is_toxic) + 1)
        / (sum(is_toxic) + 1)
    )
    return fit(sample["text"].combine_chunks(), is_toxic, settings, odds_ratio)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    keep: Sequence[str] | None = None,
    name: str = "score",
) -> DataFrame:
    """Add a toxicity score from 0 to 1 over all windows of each row's `text`, without a shuffle.

    The score depends only on the text. Null, empty and wordless texts score 0, duplicate rows are
    scored separately, and any column called `name` is overwritten. `keep` limits the pass-through columns.
    """
    return add_batched_columns(
        docs, "text", lambda texts: [model.score(texts)], f"{name} double", keep
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all input columns."""
    score_column = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, name=score_column)
        .filter(F.col(score_column) < threshold)
        .drop(score_column)
    )
