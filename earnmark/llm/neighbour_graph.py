"""Approximate nearest-neighbour graph construction using NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Each round builds a neighbourhood of forward
and reverse neighbours for every point, then compares its new members with all the other members.
Neighbourhoods are hashed into buckets of bounded size, and each vector is joined once to every bucket
that needs it. Edges are pruned to the top k per point and packed into binary before each shuffle.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnmark.llm.batches import (
    to_list_array,
    flat_values,
    list_lengths,
    lengths_to_offsets,
    pack_by_bucket,
    concat_ranges,
    unpack_binary,
)
from earnmark.llm.steps import (
    compute_num_groups,
    materialize_step,
    materialize_step_with_metrics,
)
from earnmark.llm.vectors import (
    Points,
    PointBatch,
    bucket_expr,
    compute_bucket_ids,
    deserialize_points,
)

# Maximum number of vector components to shuffle to one bucket.
BUCKET_COMPONENTS = 8 << 20
INITIAL_NEIGHBOURHOOD_SIZE = 256
INITIAL_NEIGHBOURHOODS_PER_POINT = 4

_MEMBERS_PER_PASS = 1024
_ADJACENCY_SCHEMA = (
    "point long, neighbours array<long>, distances array<float>, fresh array<boolean>"
)
_PACKED_EDGES_SCHEMA = "bucket long, owners binary, others binary, lengths binary"


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings.

    Each point keeps `degree` neighbours. The graph has converged once the fraction of new edges is
    at most `settled`.
    """

    degree: int = 32
    settled: float = 0.1
    max_rounds: int = 30


def nearest_distinct_indices(
    src: np.ndarray, dst: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each source's `k` nearest distinct edges, sorted by `src`, distance and `dst`.

    Values in `src` and `dst` must be below 2**31. For duplicate edges, the first occurrence is kept.
    """
    candidate_idx = _candidate_indices(src, dst, distances, k)
    sorted_idx = candidate_idx[
        np.lexsort((distances[candidate_idx], src[candidate_idx]))
    ]
    counts = np.bincount(src[candidate_idx])
    return sorted_idx[
        concat_ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, k))
    ]


def _candidate_indices(
    src: np.ndarray, dst: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each source's `k` nearest distinct edges, including float32 ties.

    Results are sorted by `src` and `dst`. Non-negative floats sort in the same order as their bit
    patterns, so only integer sorts are needed.
    """
    edge_keys = src.astype(np.int64) << 32 | dst
    order = np.argsort(edge_keys)
    distinct_idx = np.minimum.reduceat(
        order, np.flatnonzero(np.diff(edge_keys[order], prepend=-1))
    )
    edge_src = src[distinct_idx].astype(np.int64)
    sort_keys = edge_src << 32 | distances[distinct_idx].astype(np.float32).view(
        np.uint32
    )
    counts = np.bincount(edge_src)
    cutoff_idx = lengths_to_offsets(counts)[:-1] + np.minimum(counts, k) - 1
    return distinct_idx[sort_keys <= np.sort(sort_keys)[cutoff_idx[edge_src]]]


def reindex_ids(ids: np.ndarray) -> np.ndarray:
    """Map ids to dense zero-based indices, preserving their sort order."""
    return np.unique(ids, return_inverse=True)[1]


def build_graph(
    points: Points, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Run NN-descent and return each `point` with its final neighbourhood as `adjacent`.

    A neighbourhood holds the point itself and at most 2 * `degree` other points.
    """
    num_buckets = compute_num_groups(
        points.table,
        points.count * 2 * config.degree * points.dimensions,
        BUCKET_COMPONENTS,
    )
    num_groups = points.count // INITIAL_NEIGHBOURHOOD_SIZE + 1
    group_ids = (
        F.pmod(F.xxhash64("point", F.lit(n)), F.lit(num_groups)) + n * num_groups
        for n in range(INITIAL_NEIGHBOURHOODS_PER_POINT)
    )
    neighbourhoods = (
        points.table.select("point", F.explode(F.array(*group_ids)).alias("circle"))
        .groupBy("circle")
        .agg(
            F.sort_array(F.collect_list("point")).alias("members"),
            F.count("*").alias("newcomers"),
        )
    )
    graph = points.table.sparkSession.createDataFrame([], _ADJACENCY_SCHEMA).limit(0)
    for _ in range(config.max_rounds):
        candidates = _propose_neighbours(
            points,
            graph,
            neighbourhoods.filter("newcomers > 0"),
            num_buckets,
            config.degree,
        )
        graph, metrics = materialize_step_with_metrics(
            _update_graph(graph, candidates, num_buckets, config.degree),
            fresh=F.sum(F.size(F.array_remove("fresh", False))),
            edges=F.sum(F.size("neighbours")),
        )
        neighbourhoods = materialize_step(
            _build_neighbourhoods(graph, num_buckets, config.degree)
        )
        if (metrics["fresh"] or 0) <= config.settled * (metrics["edges"] or 0):
            break
    else:
        warnings.warn(
            f"the neighbour graph had not settled after {config.max_rounds} rounds"
        )
    return neighbourhoods.select(
        F.col("circle").alias("point"), F.col("members").alias("adjacent")
    )


def _flatten_edges(adjacency: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Flatten adjacency lists into source, destination and distance arrays."""
    src = np.repeat(
        adjacency["point"].to_numpy(), list_lengths(adjacency["neighbours"])
    )
    return (
        src,
        flat_values(adjacency["neighbours"]),
        flat_values(adjacency["distances"]),
    )


def _unpack_edges(packed: pa.Table) -> tuple[np.ndarray, ...]:
    """Deserialize a bucket's packed edges into source, destination and distance arrays."""
    dtypes = {"owners": np.int64, "others": np.int64, "lengths": np.float32}
    return tuple(
        unpack_binary(packed[name], dtype)[0] for name, dtype in dtypes.items()
    )


def _build_neighbourhoods(graph: DataFrame, num_buckets: int, degree: int) -> DataFrame:
    """Group each point with its neighbours and its `degree` nearest reverse neighbours.

    The first `newcomers` entries of `members` are those whose edge was added in the latest round.
    """

    def reverse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst, distances = _flatten_edges(batch)
            nearest_idx = _candidate_indices(
                reindex_ids(dst), reindex_ids(src), distances, degree
            )
            edges = {
                "owners": dst,
                "others": src,
                "lengths": distances,
                "fresh": flat_values(batch["fresh"]),
            }
            nearest_edges = {
                name: values[nearest_idx] for name, values in edges.items()
            }
            yield from pack_by_bucket(
                compute_bucket_ids(dst[nearest_idx], num_buckets), **nearest_edges
            ).to_batches()

    def collect_members(adjacency: pa.Table, incoming: pa.Table) -> pa.Table:
        point_ids, (src, dst, _) = adjacency["point"].to_numpy(), _flatten_edges(
            adjacency
        )
        reverse_src, reverse_dst, distances = _unpack_edges(incoming)
        nearest_idx = nearest_distinct_indices(
            reindex_ids(reverse_src), reindex_ids(reverse_dst), distances, degree
        )
        is_new = (
            np.zeros(len(point_ids), bool),
            flat_values(adjacency["fresh"]),
            unpack_binary(incoming["fresh"], bool)[0][nearest_idx],
        )
        memberships = (
            (point_ids, src, reverse_src[nearest_idx]),
            (point_ids, dst, reverse_dst[nearest_idx]),
            is_new,
        )
        return _group_members(*map(np.concatenate, memberships))

    incoming_edges = graph.mapInArrow(
        reverse_edges, f"{_PACKED_EDGES_SCHEMA}, fresh binary"
    )
    bucketed_graph = graph.withColumn("bucket", bucket_expr("point", num_buckets))
    schema = "circle long, members array<long>, newcomers long"
    return (
        bucketed_graph.groupBy("bucket")
        .cogroup(incoming_edges.groupBy("bucket"))
        .applyInArrow(collect_members, schema)
    )


def _group_members(
    centres: np.ndarray, members: np.ndarray, is_new: np.ndarray
) -> pa.Table:
    """Return one row per centre with its distinct members, new members first.

    A member is new if any of its entries for that centre is flagged in `is_new`.
    """
    (centre_ids, centre_idx), (member_ids, member_idx) = (
        np.unique(values, return_inverse=True) for values in (centres, members)
    )
    keys = np.sort(centre_idx << 32 | member_idx << 1 | ~is_new)
    keys = keys[np.diff(keys >> 1, prepend=-1) > 0]
    centre_idx = keys >> 32
    member_idx = keys.astype(np.uint32) >> 1
    is_old = keys & 1
    sorted_member_idx = np.sort((centre_idx << 1 | is_old) << 32 | member_idx).astype(
        np.uint32
    )
    return pa.table(
        {
            "circle": centre_ids,
            "members": to_list_array(
                member_ids[sorted_member_idx],
                lengths_to_offsets(np.bincount(centre_idx)),
            ),
            "newcomers": np.bincount(
                centre_idx[is_old == 0], minlength=len(centre_ids)
            ),
        }
    )


def _propose_neighbours(
    points: Points,
    graph: DataFrame,
    neighbourhoods: DataFrame,
    num_buckets: int,
    degree: int,
) -> DataFrame:
    """Find candidates in each point's neighbourhoods that are closer than its farthest current neighbour."""
    dimensions = points.dimensions
    precision = points.precision

    def generate_candidates(
        bucket_neighbourhoods: pa.Table, packed_points: pa.Table
    ) -> pa.Table:
        point_batch = deserialize_points(packed_points, dimensions, precision)
        batches = _batch_neighbourhoods(
            point_batch.rows_of(bucket_neighbourhoods["members"]),
            list_lengths(bucket_neighbourhoods["members"]),
            bucket_neighbourhoods["newcomers"].to_numpy(),
        )
        src, dst, distances = map(
            np.concatenate,
            zip(*(_local_join(point_batch, *batch, degree) for batch in batches)),
        )
        nearest_idx = _candidate_indices(src, dst, distances, degree)
        edges = {
            "owners": point_batch.ids[src[nearest_idx]],
            "others": point_batch.ids[dst[nearest_idx]],
            "lengths": distances[nearest_idx],
        }
        return pack_by_bucket(compute_bucket_ids(edges["owners"], num_buckets), **edges)

    by_bucket = neighbourhoods.withColumn(
        "bucket", bucket_expr("circle", num_buckets)
    ).groupBy("bucket")
    radii = graph.select("point", F.get("distances", degree - 1).alias("radius"))
    bucketed_points = points.send(by_bucket, "members", num_buckets, radii)
    return by_bucket.cogroup(bucketed_points.groupBy("bucket")).applyInArrow(
        generate_candidates, _PACKED_EDGES_SCHEMA
    )


def _batch_neighbourhoods(
    members: np.ndarray, sizes: np.ndarray, new_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield small matrices of equal-sized neighbourhoods, one per row, with their new-member counts."""
    offsets = lengths_to_offsets(sizes)
    order = np.lexsort((new_counts, sizes))
    for size in np.unique(sizes):
        same_size_idx = order[sizes[order] == size]
        batch_size = max(1, _MEMBERS_PER_PASS // size)
        for batch_idx in np.split(
            same_size_idx, range(batch_size, len(same_size_idx), batch_size)
        ):
            yield members[offsets[batch_idx, None] + np.arange(size)], new_counts[
                batch_idx
            ]


def _local_join(
    point_batch: PointBatch,
    neighbourhoods: np.ndarray,
    new_counts: np.ndarray,
    degree: int,
) -> tuple[np.ndarray, ...]:
    """Return directed edges in a neighbourhood batch that may improve the graph, with squared distances."""
    max_new = new_counts.max()
    size = neighbourhoods.shape[1]
    distances = _squared_distances(
        point_batch.vectors.take(neighbourhoods, axis=0), max_new
    )
    radii = point_batch.radii[neighbourhoods]
    if size > 4 * degree:
        kth_distances = np.partition(distances, degree)[..., degree]
        radii[:, :max_new] = np.minimum(
            radii[:, :max_new], np.nextafter(kth_distances, np.inf)
        )
    is_candidate = distances < np.maximum(radii[:, :max_new, None], radii[:, None])
    is_candidate &= np.arange(max_new)[:, None] < np.arange(size)
    is_candidate[np.arange(max_new) >= new_counts[:, None]] = False
    candidate_idx = np.flatnonzero(is_candidate)
    neighbourhood_idx, left_idx, right_idx = np.unravel_index(
        candidate_idx, is_candidate.shape
    )
    endpoint_idx = neighbourhood_idx * size + np.stack([left_idx, right_idx])
    edge_distances = np.broadcast_to(distances.take(candidate_idx), endpoint_idx.shape)
    is_closer = edge_distances < radii.take(endpoint_idx)
    pairs = neighbourhoods.take(endpoint_idx)
    return pairs[is_closer], pairs[::-1][is_closer], edge_distances[is_closer]


def _squared_distances(vectors: np.ndarray, num_queries: int) -> np.ndarray:
    """Compute squared distances from each neighbourhood's first `num_queries` members to all its members.

    Vectors are centred first to preserve precision for nearby points.
    """
    centred = np.subtract(vectors, vectors[:, :1], dtype=np.float64)
    squared_norms = np.einsum("ijk,ijk->ij", centred, centred)
    distances = -2 * centred[:, :num_queries] @ centred.transpose(0, 2, 1)
    distances += squared_norms[:, :num_queries, None]
    distances += squared_norms[:, None]
    return np.abs(distances, dtype=np.float32)


def _update_graph(
    graph: DataFrame, candidates: DataFrame, num_buckets: int, degree: int
) -> DataFrame:
    """Merge candidate edges into the graph, flagging newly added neighbours in `fresh`."""

    def merge_edges(adjacency: pa.Table, packed_candidates: pa.Table) -> pa.Table:
        existing_edges = _flatten_edges(adjacency)
        src, dst, distances = map(
            np.concatenate, zip(existing_edges, _unpack_edges(packed_candidates))
        )
        point_ids, src_idx = np.unique(src, return_inverse=True)
        nearest_idx = nearest_distinct_indices(
            src_idx, reindex_ids(dst), distances, degree
        )
        offsets = lengths_to_offsets(np.bincount(src_idx[nearest_idx]))
        columns = {
            "neighbours": dst[nearest_idx],
            "distances": distances[nearest_idx],
            "fresh": nearest_idx >= len(existing_edges[0]),
        }
        return pa.table(
            {
                "point": point_ids,
                **{
                    name: to_list_array(values, offsets)
                    for name, values in columns.items()
                },
            }
        )

    bucketed_graph = graph.drop("fresh").withColumn(
        "bucket", bucket_expr("point", num_buckets)
    )
    return (
        bucketed_graph.groupBy("bucket")
        .cogroup(candidates.groupBy("bucket"))
        .applyInArrow(merge_edges, _ADJACENCY_SCHEMA)
    )
