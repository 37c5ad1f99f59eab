"""Test embedding deduplication and nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from earnmark.llm import embedding_dedup, neighbour_search
from earnmark.llm.embedding_dedup import DedupConfig, find_near_duplicate_vectors
from earnmark.llm.neighbour_graph import NNDescentConfig, nearest_distinct_indices
from earnmark.llm.neighbour_search import NeighbourIndex, SearchConfig
from earnmark.llm.queries import nearest_neighbours
from earnmark.llm.vectors import bucket_expr, compute_bucket_ids
from tests.llm.support import (
    TABLE_SCHEMAS,
    reference_connected_components,
    write_corpus,
)
from tests.support import create_df, rows_of


def make_invalid_vectors(dimensions: int) -> list:
    padding = [1.0] * (dimensions - 1)
    return [
        None,
        [],
        [0.0] * dimensions,
        [None, *padding],
        [math.nan, *padding],
        [-math.inf, *padding],
        padding,
    ]


def embeddings(spark, vectors, first_id: int = 0):
    df = create_df(
        spark, list(enumerate(vectors, first_id)), TABLE_SCHEMAS["embeddings"]
    )
    return df.withColumns(
        {name: F.lit("mine") for name in ("vector", "point", "rank", "kept")}
    )


def exact_nearest_neighbours(
    vectors: np.ndarray, query: np.ndarray, exclude_id: int
) -> list[tuple[float, int]]:
    distances = np.linalg.norm(vectors.astype(float) - query, axis=1)
    return sorted(
        (distance, n) for n, distance in enumerate(distances) if n != exclude_id
    )[:10]


def test_dedup_matches_brute_force_when_clusters_exceed_window(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE", 64)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(500, 32))
    perturbed = base[:80] + 0.45 * rng.normal(size=(80, 32))
    chain = np.linspace(base[90], base[91], 9)
    clusters = [
        base[100 + n] + noise * rng.normal(size=(150, 32))
        for n, noise in enumerate((0, 0.05, 0.3))
    ]
    vectors = rng.permutation(np.vstack([base, perturbed, chain, *clusters])).astype(
        np.float32
    )
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    roots = reference_connected_components(
        range(len(vectors) + 7), np.argwhere(is_similar).tolist()
    )
    neighbour_counts = [*(is_similar.sum(axis=1) - 1), *[0] * 7]

    df = embeddings(spark_at_scale, [*vectors.tolist(), *make_invalid_vectors(32)])
    duplicate_and_null_ids_df = df.limit(3).union(
        df.limit(1).withColumn("vec_id", F.lit(None))
    )
    result_df = find_near_duplicate_vectors(
        df.union(duplicate_and_null_ids_df), DedupConfig(window=40, miss_rate=1e-4)
    )
    assert rows_of(result_df) == [
        (n, neighbour_counts[n], root, n == root) for n, root in roots.items()
    ]


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)


def random_vectors_at_cosine(
    rng, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = unit(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("mutual_cosine", [0.8, 0.93], ids=["unlinked", "linked"])
def test_finds_pairs_in_cluster_containing_one_third_of_rows(
    spark, monkeypatch, mutual_cosine
):
    monkeypatch.setattr(embedding_dedup, "TILE", 64)
    rng = np.random.default_rng(6)
    cluster = random_vectors_at_cosine(
        rng, unit(np.ones((800, 64))), math.sqrt(mutual_cosine)
    )
    near_duplicates = random_vectors_at_cosine(rng, cluster[:100], 0.91)
    singletons = rng.normal(size=(1500, 64))
    vectors = rng.permutation(np.vstack([cluster, near_duplicates, singletons])).astype(
        np.float32
    )
    is_similar = unit(vectors) @ unit(vectors).T >= 0.9
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )

    result_df = find_near_duplicate_vectors(
        embeddings(spark, vectors.tolist()), DedupConfig(window=24, at_once=24)
    )
    expected = [
        (n, is_similar[n].sum() - 1, root, n == root) for n, root in roots.items()
    ]
    mismatches = [
        row
        for row, expected_row in zip(rows_of(result_df), expected, strict=True)
        if row != expected_row
    ]
    assert len(mismatches) == 0


def test_outlier_with_min_id_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    original_compare_fringe = embedding_dedup._compare_fringe
    fringe_points = []

    def compare_fringe_spy(members_df, *args):
        fringe_points.extend(rows_of(members_df.filter("not in_core"), "point"))
        return original_compare_fringe(members_df, *args)

    monkeypatch.setattr(embedding_dedup, "_compare_fringe", compare_fringe_spy)
    cluster = [1, 0, 0] + 0.002 * np.random.default_rng(5).normal(size=(300, 3))
    result_df = find_near_duplicate_vectors(
        embeddings(spark, [[1000.0, 400.0, 0.0], *cluster.tolist()])
    )
    assert rows_of(result_df) == [(n, 300, 0, n == 0) for n in range(301)]
    assert fringe_points == [(0,)]


def test_neighbour_counts_are_exact_for_ring_with_zero_centroid(spark):
    semicircle = [
        [math.cos(angle), math.sin(angle)] for angle in np.radians(range(0, 180, 20))
    ]
    result_df = find_near_duplicate_vectors(
        embeddings(spark, [*semicircle, *np.negative(semicircle).tolist()])
    )
    assert rows_of(result_df) == [(n, 2, 0, n == 0) for n in range(18)]


def test_pass_count_grows_with_vector_count():
    assert (
        DedupConfig().needed_for(500)
        == 1
        < DedupConfig().needed_for(10**5)
        < DedupConfig().needed_for(10**9)
        < 200
    )


def test_recall_is_high_and_scores_are_exact_with_duplicate_and_invalid_vectors(
    spark, tmp_path
):
    vectors = np.random.default_rng(2).normal(size=(3998, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    data_dir = write_corpus(
        tmp_path, embeddings=enumerate([*vectors.tolist(), *make_invalid_vectors(32)])
    )
    actual = rows_of(nearest_neighbours(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (query, rank) for query in range(0, 3998, 100) for rank in range(1, 11)
    ]

    hits = 0
    for query in range(0, 3998, 100):
        neighbours = [
            (score, vec_id)
            for query_id, _, vec_id, score in actual
            if query_id == query
        ]
        assert neighbours == sorted(neighbours)
        assert all(
            score == pytest.approx(math.dist(vectors[query], vectors[n]), 1e-12)
            for score, n in neighbours
        )
        hits += len(
            {n for _, n in neighbours}
            & {n for _, n in exact_nearest_neighbours(vectors, vectors[query], query)}
        )
    assert hits >= 0.95 * len(actual)


def test_beam_widens_to_reach_min_recall_for_out_of_index_queries(spark):
    rng = np.random.default_rng(3)
    vectors, queries = (
        rng.normal(size=(count, 16)).astype(np.float32) for count in (600, 20)
    )
    index = NeighbourIndex.build(
        embeddings(spark, vectors.tolist()), NNDescentConfig(degree=6)
    )
    result_df = index.nearest(
        embeddings(spark, queries.tolist(), 1000),
        search=SearchConfig(beam=11, min_recall=0.97),
    )
    expected = {
        (1000 + q, n)
        for q, query in enumerate(queries)
        for _, n in exact_nearest_neighbours(vectors, query, -1)
    }
    assert len(expected & set(rows_of(result_df, "query_id", "vec_id"))) >= 0.97 * len(
        expected
    )


def test_small_index_returns_all_other_vectors_and_breaks_ties_by_smaller_id(spark):
    df = embeddings(spark, [[1.0, 1.0], [1.0, 3.0], [3.0, 1.0], [1.0, 1.0], [1.0, 3.0]])
    result_df = NeighbourIndex.build(df.union(df)).nearest(df.limit(1))
    assert rows_of(result_df) == [
        (0, 1, 3, 0.0),
        (0, 2, 1, 2.0),
        (0, 3, 2, 2.0),
        (0, 4, 4, 2.0),
    ]


def test_salted_join_returns_same_neighbours_for_many_identical_queries(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(neighbour_search, "SMALL_FRONTIER", 0)
    index = NeighbourIndex.build(
        embeddings(spark_at_scale, [[1.0, 1.0], [1.0, 3.0], [1.0, 6.0]])
    )
    result_df = index.nearest(
        embeddings(spark_at_scale, [[1.0, 3.0]] * 2000, 10), count=2
    )
    assert rows_of(result_df) == [
        (query, *row) for query in range(10, 2010) for row in ((1, 1, 0.0), (2, 0, 2.0))
    ]


@pytest.mark.parametrize("entries", [0, 1, 3000])
def test_nearest_distinct_indices_are_exact_with_duplicates_and_near_ties(entries):
    rng = np.random.default_rng(4)
    src_ids = 2 * rng.integers(20, size=entries)
    dst_ids = rng.integers(90, size=entries)
    distances = rng.integers(4, size=entries) + rng.integers(3, size=entries) * 1e-12
    first_index_by_pair = {
        pair: idx for idx, pair in reversed(list(enumerate(zip(src_ids, dst_ids))))
    }
    sorted_indices = sorted(
        first_index_by_pair.values(), key=lambda idx: (distances[idx], dst_ids[idx])
    )
    expected = [
        idx
        for src_id in range(40)
        for idx in [i for i in sorted_indices if src_ids[i] == src_id][:25]
    ]
    assert (
        nearest_distinct_indices(src_ids, dst_ids, distances, 25).tolist() == expected
    )


def test_spark_and_numpy_bucket_ids_match_and_are_balanced(spark):
    ids = np.array([-(2**63), -1, *range(0, 500_000, 100), 2**63 - 1])
    bucketed_df = create_df(spark, [(n,) for n in ids.tolist()], "id long").select(
        "id", bucket_expr("id", 25)
    )
    assert rows_of(bucketed_df) == list(
        zip(ids.tolist(), compute_bucket_ids(ids, 25).tolist())
    )
    assert np.bincount(compute_bucket_ids(ids, 25)).max() < 1.3 * len(ids) / 25
