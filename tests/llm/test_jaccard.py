"""Test the Jaccard similarity join and connected components against brute-force results."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from earnmark.llm.components import connected_components
from earnmark.llm.jaccard import JaccardJoin, drop_near_duplicates, intersection_size
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    random_words,
    with_conflicting_columns,
)
from tests.support import create_df, rows_of


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(1, len(words) - width + 1))
        if words
    }


def generate_near_duplicates(rng: random.Random, vocab_size: int) -> list[str]:
    """Apply cumulative random edits to a few base texts so that many pairs are near any similarity threshold."""
    footer = random_words(rng, 25, vocab_size)
    texts = []
    for length in (3, 8, 30, 60, 200):
        variants = [random_words(rng, length, vocab_size)]
        for _ in range(45):
            words = list(rng.choice(variants))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = random_words(
                rng, rng.randrange(1 + length // 8), vocab_size
            )
            variants.append(words)
        texts += [" ".join(words + footer * (rng.random() < 0.3)) for words in variants]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "percent", "vocabulary"), [(5, 75, 5000), (1, 60, 150)]
)
def test_pairs_and_groups_match_brute_force(spark_at_scale, width, percent, vocabulary):
    texts = (
        generate_near_duplicates(random.Random(width), vocabulary)
        + EDGE_CASE_TEXTS
        + ["a b c d e f g", "a b c d e f g h"]
    )
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    join = JaccardJoin.of(
        with_conflicting_columns(documents(spark_at_scale, texts)), width, percent
    )
    expected = [
        (n, len(shingle_sets[n]), root)
        for n, root in reference_connected_components(range(len(texts)), edges).items()
    ]
    assert rows_of(join.groups(), "doc_id", "size", "component_id") == expected
    representative_ids = {
        shingle_sets.index(shingle_set) for shingle_set in shingle_sets
    }
    assert rows_of(join.pairs(), "low", "high") == [
        edge for edge in edges if representative_ids.issuperset(edge)
    ]


@given(
    st.sets(st.integers(0, 120), min_size=1),
    st.sets(st.integers(0, 120), min_size=1),
    st.integers(1, 30),
)
def test_suffix_filter_has_no_false_negatives(left, right, min_overlap):
    actual = intersection_size(
        np.array(sorted(left)), np.array(sorted(right)), min_overlap
    )
    overlap = len(left & right)
    assert actual == overlap if overlap >= min_overlap else actual < min_overlap


def test_near_duplicate_cluster_takes_linear_work_and_verifies_pairs_at_most_once(
    spark, monkeypatch
):
    rng = random.Random(2)
    base_words = random_words(rng, 300)
    verified_pairs = []
    original_verify = JaccardJoin._verify
    texts = [
        " ".join([*base_words[: n % 300], f"edit{n}", *base_words[n % 300 + 1 :]])
        for n in range(1500)
    ]

    def verify_spy(join, pairs_df):
        verified_pairs.extend(rows_of(pairs_df))
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    assert set(
        rows_of(JaccardJoin.of(documents(spark, texts)).groups(), "component_id")
    ) == {(0,)}
    assert len(verified_pairs) == len(set(verified_pairs)) < 30 * len(texts)


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (7, "same"),
        (3, "SAME"),
        (3, "SAME"),
        (None, "same"),
        (4, None),
        (5, ""),
        (6, ""),
        (8, "other"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [n for n, _ in rows])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows_of(deduped_df, "doc_id", "_text_key") == [
        (n, "mine") for n in (3, 4, 5, 6, 8, None)
    ]


def test_connected_components_maps_long_chains_and_stars_to_min_node_id(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [tuple(sorted(pair)) for pair in zip(chain, chain[1:])] + [
        (n, 900) for n in range(400, 900)
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(create_df(spark, edges, "low long, high long"))
    assert rows_of(components_df) == sorted(
        (root, node) for node, root in roots.items() if root != node
    )
