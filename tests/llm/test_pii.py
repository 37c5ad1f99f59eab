"""Test rule-based PII detection against reference regexes, and the extra matches from bootstrapping.

All addresses and numbers in this module are synthetic test data.
"""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earnmark.llm.pii import BootstrapConfig, find_personal_data, redact_personal_data
from earnmark.llm.pii_mentions import KINDS, find_mentions
from earnmark.llm.queries import personal_data_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows_of


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def is_luhn_valid(value: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + n % 2)) for n, digit in enumerate(reversed(value))
    )
    return sum(map(int, doubled)) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *m.span())
        for kind, (regex, is_valid) in RULES.items()
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.-+ (é🙂a01",
                "b.c",
                "1.2.",
                "256",
                "0000 0000",
                "4111111111111111",
                "+1 555",
            ]
        )
    )
)
def test_linear_scan_matches_reference_regexes(parts):
    text = "".join(parts)
    assert sorted(
        (m.kind, m.start, m.end) for m in find_mentions(text) if m.kind
    ) == sorted(reference_pii_spans(text))


@pytest.mark.parametrize("unit", ["1", "a", "1 ", "1.", "a@", "+1(", "a-"])
def test_long_near_matches_do_not_cause_catastrophic_backtracking(unit):
    assert all(
        mention.kind in (None, "ip") for mention in find_mentions(unit * 300_000 + "(")
    )


def test_counts_and_digests_match_reference_without_false_positives(
    spark_at_scale, folders, tmp_path
):
    texts = [row["text"] for row in read_rows(folders["medium"], "documents")]
    texts += [
        *EDGE_CASE_TEXTS,
        "🙂 4111111111111111@example.com 10.0.0.1@example.org +0 000 000 000 000",
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, text, None, None, None) for n, text in enumerate(texts)],
    )
    expected = []
    for doc_id, spans in enumerate(reference_pii_spans(text or "") for text in texts):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert rows_of(personal_data_spans(spark_at_scale, data_dir)) == expected


@pytest.mark.parametrize(
    ("generations", "reaches_second_pattern"), [(1, False), (4, True)]
)
def test_bootstrapping_finds_unseen_identifiers_that_seed_new_patterns(
    spark, generations, reaches_second_pattern
):
    texts = [
        "Her pager is 555-0199.",
        "Call me at 555-0198!",
        "Order number 555-0197.",
        "Call me at 999.1.1.1",
    ]
    texts += [f"Call me at +1 202 555 01{n:02d}." for n in range(90)]
    texts += [
        f"{context} 555-01{n:02d}."
        for n in range(16)
        for context in ("Call me at", "Her pager is")
    ]
    texts += ["Order number +1 202 555 0100."] * 50
    redacted_df = redact_personal_data(
        documents(spark, texts), BootstrapConfig(generations=generations)
    )
    assert [
        text for _, text in rows_of(redacted_df.filter("doc_id < 4"), "doc_id", "text")
    ] == [
        "Her pager is <PHONE>." if reaches_second_pattern else texts[0],
        "Call me at <PHONE>!",
        *texts[2:4],
    ]


def test_seed_values_define_custom_pii_kind(spark):
    docs_df = documents(spark, [f"Staff badge: ZX{n:05d}" for n in range(9)])
    result = find_personal_data(
        docs_df, BootstrapConfig(seeds={f"zx{n:05d}": "badge" for n in range(8)})
    )
    assert (
        rows_of(result.spans.selectExpr("inline(spans)"))
        == [(13, 20, "badge", False)] * 9
    )
    assert ("staff badge <code>", "badge") in rows_of(
        result.patterns, "pattern", "kind"
    )


def test_labelled_codes_are_detected_by_default_and_seed_new_patterns(spark):
    texts = ["Passport no. X0000001", "Signed in as ZX99999", "Part number AB12345"]
    texts += [
        f"{context} ZX{n:05d}"
        for n in range(9)
        for context in ("Staff number:", "Signed in as")
    ]
    redacted_df = redact_personal_data(documents(spark, texts))
    assert [
        text for _, text in rows_of(redacted_df.filter("doc_id < 4"), "doc_id", "text")
    ] == [
        "Passport no. <ID>",
        "Signed in as <ID>",
        texts[2],
        "Staff number: <ID>",
    ]


def test_redaction_preserves_rows_and_masks_overlapping_spans_once(spark):
    texts = [
        "é 10.0.0.1@example.org.",
        "é 10.0.0.1@example.org.",
        "at 10.0.0.2",
        "at 10.0.0.3",
        None,
        "",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts, [1, 1, 1, None, 2, 3]))
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns and set(
        rows_of(redacted_df, "spans")
    ) == {("mine",)}
    expected = [
        (1, "at <IP>"),
        (1, "é <EMAIL>."),
        (1, "é <EMAIL>."),
        (2, None),
        (3, ""),
        (None, "at <IP>"),
    ]
    assert rows_of(redacted_df, "doc_id", "text") == expected
