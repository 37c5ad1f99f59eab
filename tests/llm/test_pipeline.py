"""Test the pipeline end to end, validating each stage against the previous stage's output."""

import re
from collections import Counter

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from earnmark.llm.inputs import get_tokenizer_path
from earnmark.llm.queries import BPE_TOKENIZER
from tests.llm.support import read_rows, write_corpus


def test_each_stage_applies_its_transformation(spark, folders, tmp_path):
    corpus_pipeline.run(spark, folders["medium"], str(tmp_path))
    raw = read_rows(folders["medium"], "documents")
    non_toxic, deduped, redacted, mixed, encoded = (
        pq.read_table(path).to_pylist() for path in sorted(tmp_path.iterdir())
    )
    assert all(
        list(rows[0]) == list(raw[0]) for rows in (non_toxic, deduped, redacted, mixed)
    )

    retained_ids = {row["doc_id"] for row in non_toxic}
    confusion_matrix = Counter(
        (row["toxic"], row["doc_id"] in retained_ids)
        for row in read_rows(folders["medium"], "labels")
    )
    assert (
        confusion_matrix[1, False] > 5 * confusion_matrix[1, True]
        and confusion_matrix[0, True] > 30 * confusion_matrix[0, False]
    )

    assert (
        len({row["text"] for row in non_toxic})
        > len({row["text"] for row in deduped})
        == len(deduped)
    )
    assert len(deduped) > 0.7 * len(non_toxic)
    original_texts, redacted_texts = (
        {row["doc_id"]: row["text"] for row in rows} for rows in (deduped, redacted)
    )
    assert original_texts.keys() == redacted_texts.keys() and any(
        "@" in text for text in original_texts.values()
    )
    assert not any("@" in text for text in redacted_texts.values())
    assert all(
        redacted_texts[doc_id] == text
        for doc_id, text in original_texts.items()
        if not re.search("[0-9]", text)
    )

    assert all(
        row["text"] == redacted_texts[row["doc_id"]]
        and row["n_chars"] == len(row["text"])
        for row in mixed
    )
    words_before, words_after = (
        sum(len(row["text"].split()) for row in rows) for rows in (redacted, mixed)
    )
    assert 1.47 < words_after / words_before < 1.53

    tokenizer = Tokenizer.from_file(get_tokenizer_path(BPE_TOKENIZER))
    assert Counter(row["doc_id"] for row in encoded) == Counter(
        row["doc_id"] for row in mixed
    )
    assert all(
        row["ids"] == tokenizer.encode(redacted_texts[row["doc_id"]]).ids
        for row in encoded
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
