"""Tests for the toxicity model's gradients, windowing and accuracy on held-out documents."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from earnmark.llm import toxicity
from earnmark.llm.queries import toxicity_scores
from earnmark.llm.toxicity_model import (
    NetworkSettings,
    WindowedTexts,
    ToxicityModel,
    fit,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    documents,
    random_words,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df

FAST_TRAINING_SETTINGS = NetworkSettings(epochs=3, steps_per_epoch=30)


@pytest.fixture(scope="module")
def model():
    """Train a model on texts labeled toxic when they contain the made-up insult 'zorp'."""
    rng = random.Random(1)
    labels = np.arange(300) % 3 == 0
    texts = [random_words(rng, 60, 200) + ["zorp"] * int(label) for label in labels]
    return fit(
        pa.array([" ".join(rng.sample(words, len(words))) for words in texts]),
        labels,
        FAST_TRAINING_SETTINGS,
    )


def test_gradients_match_finite_differences():
    settings = NetworkSettings(
        window=5, stride=3, embedding=2, hidden=3, gram_bits=4, epochs=0
    )
    texts = pa.array(["a bad day for a bad word", "fine", "so very bad"] * 9)
    rng = np.random.default_rng(0)
    network = fit(texts, np.arange(27) % 3 != 1, settings)
    windowed_texts = WindowedTexts(texts[:3], settings)
    network.weights.update(
        {name: rng.normal(size=value.shape) for name, value in network.weights.items()}
    )
    labels = np.array([1, 1, 0, 1])

    def compute_loss() -> float:
        logits = network.window_logits(windowed_texts).astype(float)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(
        windowed_texts, np.arange(4), labels
    ).items():
        perturbation = 1e-3 * rng.normal(size=gradient.shape)
        network.weights[name] += perturbation
        loss_plus = compute_loss()
        network.weights[name] -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=0.02, abs=3e-7
        ), name
        network.weights[name] += perturbation


def test_detects_single_toxic_word_at_any_position_in_long_text(model):
    words = random_words(random.Random(2), 20_000, 200)
    texts = [
        " ".join([*words[:position], "Zorp!", *words[position:]])
        for position in (0, 23, 24, 31, 32, 9999, 20_000)
    ]
    *toxic_scores, clean_score = model.score(pa.array([*texts, " ".join(words)]))
    assert min(toxic_scores) >= 0.5 > clean_score


def test_json_round_trip_preserves_scores(model):
    texts = pa.array(["w1 zorp w2", "w3 unheard"])
    assert list(ToxicityModel.from_json(model.to_json()).score(texts)) == list(
        model.score(texts)
    )


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, "w1 zorp w2"], [None] * (len(EDGE_CASE_TEXTS) + 1)
        )
    )
    scores = [row.score for row in toxicity.score_toxicity(docs, model).collect()]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    clean_docs = toxicity.drop_toxic(docs, model)
    assert (
        clean_docs.columns == docs.columns
        and [row.text for row in clean_docs.collect()] == EDGE_CASE_TEXTS
    )


def test_training_sample_is_capped_per_label_and_deduplicated(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "fit",
        lambda texts, labels, *args: list(zip(texts.to_pylist(), labels)),
    )
    docs = documents(spark, [f"{n % 60:02d}" * (1 + 4 * (n % 2)) for n in range(200)])
    labels = create_df(
        spark, [(n, None, n % 2) for n in range(200)] * 2, TABLE_SCHEMAS["labels"]
    )
    sample = toxicity.train_toxicity(
        docs, labels, texts_per_label=20, bytes_per_label=70
    )
    assert (
        len(set(sample)) == len(sample) == 27 and sum(label for _, label in sample) == 7
    )


def test_held_out_labels_are_excluded_from_training(
    spark, tmp_path, monkeypatch, model
):
    training_texts = []
    monkeypatch.setattr(
        toxicity,
        "fit",
        lambda texts, *args: training_texts.extend(texts.to_pylist()) or model,
    )
    rows = [(n, str(n), None, None, None) for n in range(50)]
    toxicity_scores(
        spark,
        write_corpus(
            tmp_path, documents=rows, labels=[(n, 0, n % 2) for n in range(50)]
        ),
    )
    assert set(training_texts) == {
        str(n) for n in range(50) if zlib.crc32(str(n).encode()) % 5
    }


def test_classifies_held_out_documents_accurately(spark, folders):
    folder = str(Path(folders["medium"]).with_name("sf0.1"))
    label_by_doc_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(folder, "labels")
    }
    held_out = [
        row
        for row in toxicity_scores(spark, folder).filter("held_out").collect()
        if row.doc_id in label_by_doc_id
    ]
    clean_predictions, toxic_predictions = (
        [row.predicted for row in held_out if label_by_doc_id[row.doc_id] == label]
        for label in (0, 1)
    )
    assert np.mean(clean_predictions) < 0.03 and np.mean(toxic_predictions) > 0.85
