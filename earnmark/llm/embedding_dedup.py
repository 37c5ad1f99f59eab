"""Near-duplicate detection for embeddings using sorted random projections (Charikar, 2002).

Each pass sorts the vectors by a random-hyperplane signature, which places similar vectors close
together, and compares each vector with a bounded window of its successors. Verified pairs from all
passes form the edges of a graph, which is reduced to connected components. In dense regions, more
vectors sort between the members of a pair, so the number of passes adapts to the measured density.
A dense component can exceed any window size, so its incoming edges are found by direct search.
Finally, the edges within each component are counted exactly, without being materialized.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from earnmark.llm.batches import add_batched_columns, to_list_array
from earnmark.llm.components import connected_components, with_component
from earnmark.llm.steps import materialize_step, materialize_step_with_metrics
from earnmark.llm.vectors import Points, as_matrix
from earnmark.operators.frames import union_all
from earnmark.operators.joins import lookup
from earnmark.operators.ordered import rows_before, with_prefix_aggregates
from earnmark.scratch import keeping_only_result

KEY_BITS = 63
WINDOWS_PER_RUN = 8
BATCHES_PER_SORT = 4
TILE = 1024


@dataclass(frozen=True)
class DedupConfig:
    """Settings for near-duplicate detection.

    Each pass compares every vector with the next `window` vectors. A pair matches if its cosine
    similarity is at least `threshold`. Enough passes are run that a pair exactly at the threshold is
    missed with probability at most `miss_rate` in the densest region. More similar pairs are missed
    far less often. `at_once` is the number of passes that share a shuffle, which bounds disk usage.
    """

    threshold: float = 0.9
    window: int = 512
    miss_rate: float = 0.001
    at_once: int = 8
    seed: int = 0

    def needed_for(self, vectors: int) -> int:
        """Return the minimum number of passes for this many distinct vectors, assuming a uniform distribution."""
        if vectors <= self.window + 1:
            return 1
        return self.needed_to_share(math.log2(vectors / self.window))

    def needed_to_share(self, prefix_bits: float) -> int:
        """Return the number of passes needed if two keys must share `prefix_bits` leading bits to be compared."""
        same_sign_prob = 1 - math.acos(self.threshold) / math.pi
        return max(
            1,
            math.ceil(
                math.log(self.miss_rate) / math.log1p(-(same_sign_prob**prefix_bits))
            ),
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return one row per `vec_id` with `n_links`, `component_id` (the component's minimum id) and `kept`.

    Cosine similarity is computed in double precision. Invalid vectors (see `select_valid_vectors`) match
    nothing and are kept, identical vectors match each other, and duplicate ids produce a single row.
    Rows with a null id and any extra columns are ignored.
    """
    if not 0 < config.threshold < 1:
        raise ValueError("the cosine threshold must lie between 0 and 1")
    points = Points.of(embeddings)
    components_df = _find_components(points, config)
    counts_df = materialize_step(_count_links(points, components_df, config.threshold))
    linked_df = lookup(
        with_component(points.members, components_df, "point"),
        counts_df,
        ["point"],
        skew_from=points.members,
    )
    ids_df = embeddings.select(F.col("vec_id").cast("long")).dropna().distinct()
    component_id = F.coalesce("component_id", "vec_id")
    return ids_df.join(linked_df, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _find_components(points: Points, config: DedupConfig) -> DataFrame:
    """Find connected components, adapting the number of passes to the vector density.

    The initial passes identify dense components. All edges into those are found exactly, so the passes
    restart without their members, which would otherwise fill the windows of the remaining vectors.
    """
    pass_ids = range(config.needed_for(points.count))
    ranked_df = materialize_step(_rank_by_projection(points, config, pass_ids))
    components_df = connected_components(
        _find_links_in_batches(points, ranked_df, config, pass_ids)
    )
    if points.count <= config.window + 1:
        return components_df

    edge_dfs = []
    sizes_df = components_df.groupBy(F.col("low").alias("component_id")).agg(
        (F.count("*") + 1).alias("size")
    )
    dense_df, dense_metrics = materialize_step_with_metrics(
        sizes_df.filter(F.col("size") > config.window / 2), points=F.sum("size")
    )
    if dense_metrics["points"]:
        assigned_df = materialize_step(
            lookup(
                with_component(points.table, components_df, "point"),
                dense_df,
                ["component_id"],
            )
        )
        edge_dfs.append(
            materialize_step(
                _find_dense_component_links(
                    assigned_df, points.dimensions, config.threshold
                )
            )
        )
        points = replace(
            points,
            table=assigned_df.filter(F.col("size").isNull()),
            count=points.count - dense_metrics["points"],
        )
        pass_ids = range(pass_ids.stop, pass_ids.stop + config.needed_for(points.count))
        ranked_df = materialize_step(_rank_by_projection(points, config, pass_ids))
        edge_dfs.append(_find_links_in_batches(points, ranked_df, config, pass_ids))

    if points.count > config.window + 1:
        extra_pass_ids = range(
            pass_ids.stop,
            pass_ids.start
            + config.needed_to_share(_estimate_prefix_bits(ranked_df, config.window)),
        )
        passes_per_sort = config.at_once * BATCHES_PER_SORT
        for start in range(0, len(extra_pass_ids), passes_per_sort):
            edge_dfs.append(
                _find_additional_links(
                    points, config, extra_pass_ids[start : start + passes_per_sort]
                )
            )
    return (
        connected_components(
            materialize_step(union_all([components_df, *edge_dfs]).distinct())
        )
        if edge_dfs
        else components_df
    )


def _estimate_prefix_bits(ranked_df: DataFrame, window: int) -> float:
    """Estimate the key prefix length that narrows the densest region to one window, averaged over passes.

    Compares keys that are `window` ranks apart, sampling every half window.
    """
    samples_df = ranked_df.filter((F.col("rank") % window).isin(0, window // 2))
    lead_df = samples_df.select(
        "pass", (F.col("rank") - window).alias("rank"), F.col("key").alias("key_ahead")
    )
    prefix_bits = KEY_BITS - F.length(
        F.bin(F.col("key").bitwiseXOR(F.col("key_ahead")))
    )
    max_bits_df = (
        samples_df.join(lead_df, ["pass", "rank"])
        .groupBy("pass")
        .agg(F.max(prefix_bits + 1).alias("bits"))
    )
    return max_bits_df.agg(F.avg("bits")).first()[0]


def _find_additional_links(
    points: Points, config: DedupConfig, pass_ids: range
) -> DataFrame:
    """Find the edges for the given passes, then delete the intermediate ranks to limit disk usage."""

    @keeping_only_result
    def find_edges(points_df: DataFrame) -> DataFrame:
        search_points = replace(points, table=points_df)
        return _find_links_in_batches(
            search_points,
            materialize_step(_rank_by_projection(search_points, config, pass_ids)),
            config,
            pass_ids,
        ).distinct()

    return find_edges(points.table)


def _find_links_in_batches(
    points: Points, ranked_df: DataFrame, config: DedupConfig, pass_ids: range
) -> DataFrame:
    batch_dfs = (
        ranked_df.filter(F.col("pass").between(start, start + config.at_once - 1)).drop(
            "key"
        )
        for start in pass_ids[:: config.at_once]
    )
    return union_all(
        [
            materialize_step(_find_window_links(points, batch_df, config))
            for batch_df in batch_dfs
        ]
    )


def _rank_by_projection(
    points: Points, config: DedupConfig, pass_ids: range
) -> DataFrame:
    """Compute the `key` and `rank` of each `point` in each given `pass`. Only keys are sorted, not vectors."""
    num_passes = len(pass_ids)
    dimensions = points.dimensions

    def compute_signatures(vectors: pa.Array) -> list[pa.Array]:
        matrix = as_matrix(vectors, dimensions)
        rng = np.random.default_rng([config.seed, pass_ids.start])
        signs = (
            matrix @ rng.standard_normal((dimensions, KEY_BITS)) > 0
            for _ in range(num_passes)
        )
        keys = np.column_stack([bits @ (1 << np.arange(KEY_BITS)) for bits in signs])
        return [to_list_array(keys.ravel(), np.arange(len(keys) + 1) * num_passes)]

    signatures_df = materialize_step(
        add_batched_columns(
            points.table,
            "vector",
            compute_signatures,
            "keys array<long>",
            ["point"],
            1 << 20,
        )
    )
    exploded_df = signatures_df.select(
        "point", F.posexplode("keys").alias("pass", "key")
    )
    pass_keys_df = exploded_df.withColumn("pass", F.col("pass") + pass_ids.start)
    return with_prefix_aggregates(
        pass_keys_df, ["pass"], ["key", "point"], rank=rows_before()
    )


def _cosine_similarities(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        first
        @ second.T
        / np.sqrt(np.outer((first * first).sum(axis=1), (second * second).sum(axis=1)))
    )


def _find_window_links(
    points: Points, ranked_df: DataFrame, config: DedupConfig
) -> DataFrame:
    """Find edges that connect all verified pairs, processing runs of ranks that overlap by one window."""
    dimensions = points.dimensions
    window = config.window
    run_length = config.window * WINDOWS_PER_RUN
    step = max(1, window // 4)

    def find_run_edges(run: pa.Table) -> pa.Table:
        run = run.sort_by("rank")
        matrix = as_matrix(run["vector"], dimensions)
        ids = run["point"].to_numpy()
        pairs = []
        for start in range(0, min(len(ids), run_length), step):
            is_match = (
                _cosine_similarities(
                    matrix[start : start + step], matrix[start : start + step + window]
                )
                >= config.threshold
            )
            pairs.append(np.argwhere(np.tril(np.triu(is_match, 1), window)) + start)
        roots = ids[_find_component_roots(np.concatenate(pairs), len(ids))]
        return pa.table(
            {"low": np.minimum(ids, roots), "high": np.maximum(ids, roots)}
        ).filter(ids != roots)

    run_ids = (
        F.expr(f"greatest(rank - {offset}, 0) div {run_length}")
        for offset in (0, window)
    )
    runs_df = ranked_df.withColumn(
        "run", F.explode(F.array_distinct(F.array(*run_ids)))
    )
    run_vectors_df = runs_df.join(points.table.select("point", "vector"), "point")
    return (
        run_vectors_df.groupBy("pass", "run")
        .applyInArrow(find_run_edges, "low long, high long")
        .distinct()
    )


def _find_component_roots(pairs: np.ndarray, count: int) -> np.ndarray:
    """Return the minimum reachable node for each of `count` nodes, using `pairs` as edges."""
    roots = np.arange(count)
    while len(pairs):
        np.minimum.at(roots, pairs.max(axis=1), pairs.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return roots


def _find_dense_component_links(
    assigned_df: DataFrame, dimensions: int, threshold: float
) -> DataFrame:
    """Return an edge to each dense component (non-null `size`) from every external point that matches a member.

    A matching point's angle to the centroid is at most the component's angular radius plus the
    threshold angle, so points beyond that bound are pruned before comparison with the members.
    """

    def find_tile_edges(tile_pair: pa.Table) -> pa.Table:
        is_query = tile_pair["asks"].to_numpy()
        matrix = as_matrix(tile_pair["vector"], dimensions)
        has_match = (
            _cosine_similarities(matrix[is_query], matrix[~is_query]) >= threshold
        ).any(axis=1)
        ids = tile_pair["point"].to_numpy()[is_query][has_match]
        component_id = tile_pair["component_id"][0].as_py()
        return pa.table(
            {
                "low": np.minimum(ids, component_id),
                "high": np.maximum(ids, component_id),
            }
        )

    members = assigned_df.filter(F.col("size").isNotNull())
    centroids_df = materialize_step(_compute_centroids(members))
    # If the centroid is the zero vector, every angle is 0 and no candidates are pruned.
    angle = F.acos(F.greatest(F.least(_cosine_to_centroid(), F.lit(1.0)), F.lit(-1.0)))
    extents_df = (
        lookup(members, centroids_df, ["component_id"], "inner")
        .groupBy("component_id")
        .agg(
            F.max(angle).alias("radius"), F.ceil(F.count("*") / TILE).alias("all_tiles")
        )
    )
    candidates_df = materialize_step(
        assigned_df.select("point", "vector", F.col("component_id").alias("home"))
        .crossJoin(materialize_step(centroids_df.join(extents_df, "component_id")))
        .filter(
            (F.col("home") != F.col("component_id"))
            & (angle <= F.col("radius") + math.acos(threshold) + 1e-6)
        )
        .select("component_id", "point", "vector", "all_tiles")
    )
    tile_counts_df = materialize_step(
        candidates_df.groupBy("component_id", "all_tiles").agg(
            F.ceil(F.count("*") / TILE).alias("fringe_tiles")
        )
    )
    side_dfs = (
        lookup(side_df, tile_counts_df, ["component_id"], "inner")
        for side_df in (candidates_df.drop("all_tiles"), members)
    )
    return (
        _group_tile_pairs(*side_dfs)
        .applyInArrow(find_tile_edges, "low long, high long")
        .distinct()
    )


def _count_links(
    points: Points, components_df: DataFrame, threshold: float
) -> DataFrame:
    """Compute the exact `n_links` of each `point` within its component.

    A component's core consists of the points within half the threshold angle of its centroid. Core points
    all match each other, so only pairs that include a non-core (fringe) point need to be compared.
    """
    endpoints = F.explode(F.array("low", "high")).alias("point")
    membership_df = components_df.select(
        F.col("low").alias("component_id"), endpoints
    ).distinct()
    vectors_df = materialize_step(membership_df.join(points.table, "point"))
    members = materialize_step(
        lookup(
            vectors_df,
            materialize_step(_compute_centroids(vectors_df)),
            ["component_id"],
            "inner",
        )
        .withColumn(
            "in_core",
            F.coalesce(_cosine_to_centroid(), F.lit(0.0))
            > math.cos(math.acos(threshold) / 2) + 1e-9,
        )
        .drop("centre")
    )
    totals_df = members.groupBy("component_id").agg(
        F.sum(F.when(F.col("in_core"), F.col("copies"))).alias("core_copies"),
        F.ceil(F.count("*") / TILE).alias("all_tiles"),
        F.ceil(F.count_if(~F.col("in_core")) / TILE).alias("fringe_tiles"),
    )
    with_totals_df = lookup(members, totals_df, ["component_id"], "inner")
    duplicate_counts_df = points.table.select(
        "point", (F.col("copies") - 1).alias("n_links")
    )
    core_counts_df = with_totals_df.filter("in_core").select(
        "point", (F.col("core_copies") - F.col("copies")).alias("n_links")
    )
    fringe_counts_df = _compare_fringe(
        with_totals_df.filter("fringe_tiles > 0"), points.dimensions, threshold
    )
    return (
        union_all([duplicate_counts_df, core_counts_df, fringe_counts_df])
        .groupBy("point")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _compute_centroids(vectors_df: DataFrame) -> DataFrame:
    """Compute each component's `centre` as the sum of its unit vectors, so a few outliers cannot skew it."""
    normalized_value = F.try_divide("value", "length")
    return (
        vectors_df.withColumn("length", _norm("vector"))
        .select("component_id", "length", F.posexplode("vector").alias("axis", "value"))
        .groupBy("component_id", "axis")
        .agg(F.sum(normalized_value).alias("value"))
        .groupBy("component_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "centre"
            )
        )
    )


def _cosine_to_centroid() -> Column:
    return F.try_divide(_dot("vector", "centre"), _norm("vector") * _norm("centre"))


def _norm(vector: str) -> Column:
    return F.sqrt(_dot(vector, vector))


def _dot(first: str, second: str) -> Column:
    products = F.zip_with(first, second, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _compare_fringe(members: DataFrame, dimensions: int, threshold: float) -> DataFrame:
    """Count edges by comparing each tile of non-core points with each tile of their whole component."""

    def count_tile_edges(tile_pair: pa.Table) -> pa.Table:
        is_query, in_core, ids, copies = (
            tile_pair[name].to_numpy()
            for name in ("asks", "in_core", "point", "copies")
        )
        matrix = as_matrix(tile_pair["vector"], dimensions)
        is_match = (
            _cosine_similarities(matrix[is_query], matrix[~is_query]) >= threshold
        ) & (ids[is_query, None] != ids[~is_query])
        edge_counts = np.empty_like(copies)
        edge_counts[is_query], edge_counts[~is_query] = (
            is_match @ copies[~is_query],
            (copies[is_query] @ is_match) * in_core[~is_query],
        )
        return pa.table({"point": ids, "n_links": edge_counts})

    tile_pairs = _group_tile_pairs(
        members.filter(~F.col("in_core")), members, "copies", "in_core"
    )
    return tile_pairs.applyInArrow(count_tile_edges, "point long, n_links long")


def _group_tile_pairs(
    queries_df: DataFrame, members: DataFrame, *extra_cols: str
) -> GroupedData:
    """Group each tile of `queries_df` (flagged by `asks`) with each tile of `members` in the same component."""

    def replicate_across_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            "component_id",
            "point",
            "vector",
            *extra_cols,
            F.lit(side == "fringe").alias("asks"),
            F.pmod(F.xxhash64("point"), F.col(f"{side}_tiles")).alias(side),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)).alias(
                other_side
            ),
        )

    tile_pairs_df = replicate_across_tiles(queries_df, "fringe", "all").unionByName(
        replicate_across_tiles(members, "all", "fringe")
    )
    return tile_pairs_df.groupBy("component_id", "fringe", "all")
