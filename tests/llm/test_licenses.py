"""Test license scanning against a naive word-by-word search and on edited notices."""

import random
import re

from earnmark.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from earnmark.llm.licenses import scan_licenses
from earnmark.llm.queries import license_scan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows_of

BSD_NOTICE = dict(LICENSE_NOTICES)["bsd"]


def summarize_name_matches(text: str | None) -> tuple:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    phrases = [(label, name.encode().lower().split()) for label, name in LICENSE_NAMES]
    matches = [
        (n, label)
        for n in range(len(words))
        for label, phrase in phrases
        if words[n : n + len(phrase)] == phrase
    ]
    positions = [n for n, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        ",".join(labels),
    )


def find_notice_spans(spark, texts) -> list[list[tuple]]:
    rows = sorted(scan_licenses(documents(spark, texts)).collect())
    return [
        [(s.label, s.first_word, s.end_word) for s in row.spans if not s.is_name]
        for row in rows
    ]


def test_finds_every_license_name_occurrence(spark_at_scale, folders, tmp_path):
    rng = random.Random(1)
    parts = [
        "MIT",
        "mit",
        "License",
        "license",
        "apache",
        "General",
        "public",
        "licenses",
        "mİt",
        "licenseé",
    ]
    texts = [
        rng.choice(" _\n-").join(rng.choices(parts, k=rng.randrange(60)))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "mit license " * 3000,
        *(row["text"] for row in read_rows(folders["small"], "documents")),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, text, None, None, None) for n, text in enumerate(texts)],
    )
    actual = rows_of(license_scan(spark_at_scale, data_dir))
    assert [row[1:6] for row in actual] == [
        summarize_name_matches(text) for text in texts
    ]
    for *_, name_labels, labels, score in actual:
        assert set(name_labels.split(",")) <= {"", *labels.split(",")} and (
            0.8 <= score <= 1 if labels else score == 0
        )


def test_distinguishes_notices_of_similar_licenses(spark):
    actual = find_notice_spans(
        spark, [f"Some words. {text} More words." for _, text in LICENSE_NOTICES]
    )
    assert [[span[:2] for span in spans] for spans in actual] == [
        [(label, 2)] for label, _ in LICENSE_NOTICES
    ]


def test_diagonal_alignment_tolerates_edits_but_rejects_partial_or_reordered_notices(
    spark,
):
    words = BSD_NOTICE.split()
    edited = [*words[:5], "plain", "old", *words[5:12], *words[13:]]
    texts = [edited, words[:12], [*words[11:], *words[:11]], words * 2]
    assert find_notice_spans(spark, [" ".join(text) for text in texts]) == [
        [("bsd", 0, 22)],
        [],
        [],
        [("bsd", 0, 21), ("bsd", 21, 42)],
    ]


def test_rows_with_null_or_duplicate_ids_are_scanned_independently(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["MIT License", "MIT License", "no", None], [1, 1, 1, None])
    )
    result_df = scan_licenses(docs_df).selectExpr("doc_id", "n_words", "size(spans)")
    assert rows_of(result_df) == [(1, 1, 0), (1, 2, 1), (1, 2, 1), (None, 0, 0)]
