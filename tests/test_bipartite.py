"""Compare packed-graph message passing and product community detection with brute-force results."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from earnmark.models import recommend
from earnmark.operators import bipartite
from earnmark.operators.sizing import estimated_bytes
from earnmark.scratch import materialize
from tests.support import create_df, get_physical_plan, rows_of, create_session

PAIRS_SCHEMA = "rep_id string, product_id string, n long"


@pytest.fixture
def edges(monkeypatch) -> list[tuple]:
    monkeypatch.setattr(bipartite, "EDGES_PER_BLOCK", 30)
    rng = random.Random(5)
    reps = ["", "é", *["house"] * 9, *(f"R{n}" for n in range(25))]
    counts = Counter((rng.choice(reps), f"P{rng.randrange(30)}") for _ in range(160))
    return [(*pair, n) for pair, n in counts.items()]


def test_gather_aggregates_all_neighbours_and_shuffles_only_values(spark, edges):
    expected = Counter()
    for rep_id, product_id, n in edges:
        expected[rep_id] += n * int(product_id[1:])
    values = create_df(
        spark, [(f"P{n}", n) for n in range(30)], "product_id string, value long"
    )
    with bipartite.packed_graph(
        create_df(spark, edges, PAIRS_SCHEMA), recommend.PAIR_KEYS, "n"
    ) as graph:
        sums = graph.gather(
            "rep_id",
            values,
            lambda node, n, value: [np.bincount(node, n * value)],
            "total long",
        )
        assert graph.blocks > 2 and "ENSURE_REQUIREMENTS" not in get_physical_plan(sums)
        assert rows_of(sums) == sorted(expected.items())
    assert not any(side.storageLevel.useDisk for side in graph.sides.values())


def test_round_trip_aggregates_values_over_two_hops(spark, edges):
    def weighted_sum(node, n, value):
        return np.bincount(node, n * value)

    product_totals, expected = Counter(), Counter()
    for rep_id, product_id, n in edges:
        product_totals[product_id] += n * len(rep_id)
    for rep_id, product_id, n in edges:
        expected[rep_id] += n * product_totals[product_id]
    values = create_df(
        spark,
        [(rep_id, len(rep_id)) for rep_id in expected],
        "rep_id string, value long",
    )
    with bipartite.packed_graph(
        create_df(spark, edges, PAIRS_SCHEMA), recommend.PAIR_KEYS, "n"
    ) as graph:
        sums = graph.round_trip(
            "rep_id",
            values,
            weighted_sum,
            lambda *arrays: [weighted_sum(*arrays)],
            "total long",
        )
        assert graph.blocks > 2 and "ENSURE_REQUIREMENTS" not in get_physical_plan(sums)
        assert rows_of(sums) == sorted(expected.items())


def test_communities_match_label_propagation_without_broadcast(
    spark, edges, stored_steps
):
    def propagate_labels(labels: dict, weighted_edges: list[tuple]) -> dict:
        weighted_degrees = Counter()
        votes = defaultdict(Counter)
        for _, source, n in weighted_edges:
            weighted_degrees[source] += n
        for target, source, n in weighted_edges:
            votes[target][labels[source]] += int(
                n / math.sqrt(weighted_degrees[source]) * 1e6
            )
        return {
            target: max(zip(label_votes.values(), label_votes))[1]
            for target, label_votes in votes.items()
        }

    pairs = create_df(spark, edges, PAIRS_SCHEMA)
    initial_rep_labels = propagate_labels(
        dict(rows_of(pairs.select("product_id", F.xxhash64("product_id")))), edges
    )
    expected = propagate_labels(
        propagate_labels(
            initial_rep_labels,
            [(product_id, rep_id, n) for rep_id, product_id, n in edges],
        ),
        edges,
    )
    rep_degrees = Counter(rep_id for rep_id, *_ in edges)
    actual = rows_of(recommend.find_communities(pairs, 1, 1.0))
    assert actual == sorted(
        (rep_id, label, rep_degrees[rep_id]) for rep_id, label in expected.items()
    )
    assert not any("Broadcast" in step.plan for step in stored_steps)


def test_candidate_ranks_are_not_broadcast_when_rep_table_is_small(spark):
    session = create_session(spark, {})
    sales = session.range(0, 40_000, 1, 1).selectExpr(
        "string(id % 10) AS rep_id", "md5(string(id)) AS product_id"
    )
    reps = session.range(0, 10, 1, 1).selectExpr(
        "string(id) AS rep_id", "id % 2 AS community", "4000L AS partners"
    )
    pairs = materialize(sales)
    members = materialize(reps)
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", str(50 * estimated_bytes(members))
    )
    candidates = recommend.generate_unsold_candidates(pairs, members, 5)
    assert "Broadcast" not in get_physical_plan(candidates)
    assert candidates.count() == 10 * 2 * 5
