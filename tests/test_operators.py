"""Test the skew-safe operators against brute-force reference implementations."""

import math
import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earnmark.operators import joins
from earnmark.operators.changes import split_by_time
from earnmark.operators.components import find_connected_components
from earnmark.operators.frames import union_all
from earnmark.operators.hierarchy import traverse_hierarchy
from earnmark.operators.joins import lookup, sparse_lookup
from earnmark.operators.ordered import (
    min_before,
    previous_row,
    rows_before,
    with_prefix_aggregates,
    sum_before,
)
from earnmark.operators.quantiles import (
    quantile_position,
    compute_interpolated_percentiles,
    compute_order_statistics,
)
from earnmark.operators.sizing import repartition_for_parallelism
from earnmark.operators.spread import compute_moments
from tests.support import assert_same_rows, create_df, get_physical_plan, rows_of


def rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("join", [lookup, sparse_lookup])
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(spark_at_scale, how, nulls_match, join):
    keys = ["hot"] * 1500 + [None] * 900 + ["lost"] * 600 + [f"k{n}" for n in range(40)]
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("unused", 5)]
    expected = []
    for key in keys:
        matches = [
            row
            for row in lookup_rows
            if row[0] == key and (nulls_match or key is not None)
        ]
        expected += {
            "inner": matches,
            "left": matches or [(key, None)],
            "left_semi": [(key,)] if matches else [],
            "left_anti": [] if matches else [(key,)],
        }[how]
    facts_df = create_df(spark_at_scale, zip(keys), "key string")
    joined_df = join(
        facts_df,
        create_df(spark_at_scale, lookup_rows, "key string, v int"),
        ["key"],
        how,
        nulls_match,
    )
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(rows_of(joined_df), expected)


def test_hot_key_detection_flags_only_skewed_keys(spark_at_scale):
    df = spark_at_scale.range(200_000).selectExpr(
        "id", "id % 100 AS even", "if(id % 3 = 0, 0, id) AS skewed"
    )
    hot_hashes = joins.hot_key_hashes(df, ["id"], ["even"], ["skewed"])
    assert [len(hashes) for hashes in hot_hashes] == [0, 0, 1]


def test_lookup_distributes_identical_rows_across_partitions(spark_at_scale):
    facts_df = spark_at_scale.range(40_000, numPartitions=16).select(
        (F.col("id") * 0).alias("key")
    )
    lookup_df = spark_at_scale.range(10).select(F.col("id").alias("key"))
    assert max(rows_per_partition(lookup(facts_df, lookup_df, ["key"]))) <= 20_000


def test_lookup_broadcasts_only_known_small_tables(spark):
    facts_df = spark.range(1000)
    assert "Broadcast" in get_physical_plan(lookup(facts_df, spark.range(1000), ["id"]))
    assert "Broadcast" not in get_physical_plan(
        lookup(facts_df, spark.range(10**10), ["id"])
    )


def test_lookup_does_not_broadcast_small_file_with_large_uncompressed_size(
    spark, tmp_path
):
    spark.range(200_000).withColumn("name", F.lit("x" * 5000)).write.parquet(
        str(tmp_path / "side")
    )
    facts_df = spark.range(10**7)
    lookup_df = spark.read.parquet(str(tmp_path / "side"))
    assert "Broadcast" in get_physical_plan(facts_df.join(lookup_df, "id", "left"))
    assert "Broadcast" not in get_physical_plan(lookup(facts_df, lookup_df, ["id"]))
    assert "Broadcast" in get_physical_plan(
        lookup(facts_df, lookup_df.withColumn("name", F.lit("x")), ["id"])
    )


@pytest.mark.parametrize(
    ("words", "least", "most"),
    [(500, 1000, 2500), (50, 10_000, 40_000), (5, 10**5, 10**5)],
)
def test_sparse_lookup_shuffles_only_prefiltered_rows(
    spark_at_scale, monkeypatch, words, least, most
):
    shuffled_counts = []

    def lookup_spy(facts_df, *args, **kwargs):
        shuffled_counts.append(facts_df.count())
        return lookup(facts_df, *args, **kwargs)

    monkeypatch.setattr(joins, "lookup", lookup_spy)
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    facts_df = spark_at_scale.range(10**5)
    lookup_df = spark_at_scale.range(0, 10**5, 100)
    assert sparse_lookup(facts_df, lookup_df, ["id"], "left_anti").count() == 99_000
    assert least <= shuffled_counts[0] <= most


def test_lookup_rejects_mismatched_join_key_types(spark):
    int_key_df = spark.range(1).select(F.col("id").cast("int"))
    with pytest.raises(ValueError, match="same types"):
        lookup(spark.range(1), int_key_df, ["id"])


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("by", [["group"], []])
def test_prefix_aggregates_accumulate_across_partitions(spark_at_scale, by):
    rng = random.Random(3)
    values = [None, Decimal("0.000000001"), Decimal(-7), Decimal("123456789012.5")]
    groups = ["a", *["hot"] * 12, *[None] * 6, "z"]
    rows = [(rng.choice(groups), index, rng.choice(values)) for index in range(400)]
    expected = []
    for group, index, value in rows:
        preceding_rows = [row for row in rows[:index] if not by or row[0] == group]
        non_null_values = [row[2] for row in preceding_rows if row[2] is not None]
        previous = preceding_rows[-1][1:] if preceding_rows else None
        expected.append(
            (
                index,
                len(preceding_rows),
                sum(non_null_values),
                min(non_null_values, default=None),
                previous,
            )
        )
    result_df = with_prefix_aggregates(
        create_df(
            spark_at_scale,
            rng.sample(rows, 400),
            "group string, place int, value decimal(27,9)",
        ),
        by,
        ["place"],
        position=rows_before(),
        total=sum_before(F.col("value")),
        least=min_before(F.col("value")),
        previous=previous_row("place", "value"),
    )
    assert rows_of(result_df.drop("group", "value")) == expected


def test_prefix_aggregates_distribute_and_number_identical_rows(spark_at_scale):
    duplicates_df = spark_at_scale.range(4000, numPartitions=16).select(
        (F.col("id") * 0).alias("key")
    )
    result_df = with_prefix_aggregates(
        duplicates_df, ["key"], ["key"], position=rows_before()
    )
    assert rows_of(result_df, "position") == list(zip(range(4000)))
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in result_df.select(
            F.spark_partition_id(), "position"
        ).collect()
    )
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) <= 1500


def test_order_statistics_are_exact(spark_at_scale):
    rng = random.Random(5)
    groups = {
        "wide": [rng.lognormvariate(0, 5) * rng.choice([-1, 1]) for _ in range(501)],
        "crowded": [1000 + rng.random() / 100 for _ in range(400)],
        None: [0.0] * 30 + [5.0] * 10,
        "single": [-3.5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_df(spark_at_scale, rows, "name string, value double")

    positions = {"q1": quantile_position(1, 4), "q3": quantile_position(3, 4)}
    expected = [
        (
            name,
            len(values),
            *(sorted(values)[math.ceil(len(values) * k / 4) - 1] for k in (1, 3)),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(
        rows_of(compute_order_statistics(df, ["name"], "value", positions)), expected
    )

    percentiles = (0, 10, 50, 100)
    expected = [
        (name, *np.percentile(values, percentiles)) for name, values in groups.items()
    ]
    assert_same_rows(
        rows_of(compute_interpolated_percentiles(df, ["name"], "value", percentiles)),
        expected,
    )


def compute_spread(spark, values):
    return compute_moments(
        create_df(spark, zip(map(Decimal, values)), "x decimal(27,9)"), "x"
    )


def test_outlier_bounds_include_value_exactly_on_boundary(spark):
    assert compute_spread(spark, ["0", "0", "0", "0", "0.1", "0.5"]).fences(2) == (
        Decimal("-0.3"),
        Decimal("0.5"),
    )


def test_stddev_preserves_precision_for_large_values(spark):
    values = [Decimal(f"-900000000000000.00000000{digit}") for digit in (1, 2, 6)]
    assert compute_spread(spark, values).deviation == pytest.approx(
        float(statistics.stdev(values))
    )
    assert not compute_spread(spark, ["0.1"] * 7).varies


def walk_manager_chain(managers: dict, rep_id: str) -> tuple[list[str], tuple]:
    chain = [rep_id]
    while managers[chain[-1]] in managers and managers[chain[-1]] not in chain:
        chain.append(managers[chain[-1]])
    next_manager = managers[chain[-1]]
    if next_manager in chain:
        outcome = "in_loop" if next_manager == rep_id else "below_loop"
        return chain, (outcome, min(chain[chain.index(next_manager) :]), None)
    return chain, (
        "missing_manager" if next_manager else "top",
        chain[-1],
        len(chain) - 1,
    )


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(bosses=st.lists(st.none() | st.integers(0, 30), min_size=20, max_size=30))
@example(bosses=[*range(1, 70), 33])
@example(bosses=[None, *range(64)])
def test_traverse_hierarchy_matches_brute_force(spark, bosses):
    managers = {
        f"R{n}": manager if manager is None else f"R{manager}"
        for n, manager in enumerate(bosses)
    }
    chains = {rep_id: walk_manager_chain(managers, rep_id) for rep_id in managers}
    team_sizes = Counter(member for chain, _ in chains.values() for member in chain)
    reporting_lines_df = create_df(
        spark, managers.items(), "rep_id string, manager_id string"
    )
    hierarchy_df = traverse_hierarchy(
        reporting_lines_df.withColumn("size", F.lit(1).cast("long")), ["size"]
    )
    expected = [
        (rep_id, *result, team_sizes[rep_id]) for rep_id, (_, result) in chains.items()
    ]
    assert_same_rows(rows_of(hierarchy_df), expected)


def test_connected_components_handle_long_path_and_star_graphs(spark):
    nodes = random.Random(9).sample([f"N{n:03d}" for n in range(90)], 90)
    path = nodes[:60]
    star = nodes[60:88]
    pair = nodes[88:]
    edges = [
        *zip(path, path[1:]),
        *((max(star), leaf) for leaf in star if leaf != max(star)),
        pair,
        pair,
    ]
    components_df = find_connected_components(
        create_df(spark, map(sorted, edges), "low string, high string")
    )
    expected = [
        (node, min(component)) for component in (path, star, pair) for node in component
    ]
    assert rows_of(components_df, "node", "group") == sorted(expected)


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_split_by_time_assigns_each_row_to_exactly_one_batch(spark_at_scale, batches):
    timestamps = [
        datetime(2024, 3, 10) + timedelta(minutes=7 * (n // 2)) for n in range(90)
    ]
    df = create_df(spark_at_scale, zip([*timestamps, None]), "at timestamp_ntz")
    batch_dfs = split_by_time(df, "at", batches)
    assert len(batch_dfs) == batches
    assert rows_of(union_all(batch_dfs)) == rows_of(df)


def test_repartitions_only_inputs_with_few_row_groups(spark, tmp_path):
    df = spark.range(400_000).select(F.xxhash64("id"))
    df.coalesce(1).write.parquet(str(tmp_path / "one"))
    df.repartition(8).write.parquet(str(tmp_path / "many"))
    single_file_df, multi_file_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("one", "many")
    )
    large_df = spark.range(10**13)
    assert (repartition_for_parallelism(single_file_df) is single_file_df) == (
        spark.sparkContext.defaultParallelism < 3
    )
    assert (
        repartition_for_parallelism(multi_file_df) is multi_file_df
        and repartition_for_parallelism(large_df) is large_df
    )
