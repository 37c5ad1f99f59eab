"""Approximate nearest neighbours by greedy search over the neighbour graph.

All queries traverse the graph together, starting from shared entry points and from their own vector
if it is indexed. Each keeps a beam of the nearest points seen so far; every hop expands the
unvisited points in the beam, until the beam no longer changes.
Recall is then measured against brute force on a sample of queries, and the beam widened if it is too low.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnmark.llm.batches import (
    to_list_array,
    flat_values,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
)
from earnmark.llm.neighbour_graph import (
    BUCKET_COMPONENTS,
    NNDescentConfig,
    build_graph,
    nearest_distinct_indices,
    reindex_ids,
)
from earnmark.llm.steps import (
    compute_num_groups,
    materialize_step,
    materialize_step_with_metrics,
)
from earnmark.llm.vectors import (
    Points,
    as_matrix,
    bucket_expr,
    deserialize_points,
    select_valid_vectors,
    vector_key,
)
from earnmark.operators.frames import union_all
from earnmark.operators.joins import lookup

# A frontier up to this size fits in a single task, so its join skips hot-key detection.
SMALL_FRONTIER = 100_000
_PAIRS_PER_PASS = 1024
_BEAM_COLUMNS = {
    "nearest": "array<long>",
    "distances": "array<double>",
    "visited": "array<boolean>",
}


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. The beam doubles until recall on `audited_queries` hash-sampled queries reaches `min_recall`."""

    beam: int = 96
    min_recall: float = 0.95
    audited_queries: int = 200


@dataclass(frozen=True)
class NeighbourIndex:
    """The distinct vectors of a table and their neighbour graph, both stored in shared scratch tables."""

    points: Points
    graph: DataFrame
    degree: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
    ) -> "NeighbourIndex":
        """Index every row that has a `vec_id` and a valid `embedding`; see `select_valid_vectors`."""
        points = Points.of(embeddings)
        return cls(points, build_graph(points, config), config.degree)

    def nearest(
        self, queries: DataFrame, count: int = 10, search: SearchConfig = SearchConfig()
    ) -> DataFrame:
        """Find the `count` approximate nearest neighbours of each query (`vec_id`, `embedding`), or all rows if fewer.

        Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the Euclidean distance in double
        precision. Ties go to the smaller id. A query never matches its own id, invalid queries return
        no rows, and other columns are ignored. Queries need not be rows of the index.
        """
        adjacency_by_key = (
            self.points.table.select("point", vector_key())
            .join(self.graph, "point")
            .drop("point")
        )
        valid_queries = lookup(
            select_valid_vectors(queries, self.points.dimensions).select(
                "*", vector_key()
            ),
            adjacency_by_key,
            ["key"],
        )
        valid_queries, metrics = materialize_step_with_metrics(
            valid_queries.withColumnRenamed("vec_id", "query_id"), queries=F.count("*")
        )
        sampled_queries = valid_queries.orderBy(F.xxhash64("query_id")).limit(
            search.audited_queries
        )
        ground_truth = materialize_step(
            self._rows(self._brute_force(sampled_queries, count + 1), count)
        )

        beams = valid_queries.select(
            "query_id",
            "vector",
            *(
                F.array().cast(dtype).alias(name)
                for name, dtype in _BEAM_COLUMNS.items()
            ),
        )
        beam = max(search.beam, count + 1)
        while True:
            entry_points = (
                self.points.table.orderBy(F.xxhash64("point"))
                .limit(beam)
                .agg(F.collect_list("point"))
            )
            start_points = F.concat(
                entry_points.scalar(), F.coalesce("adjacent", F.array())
            )
            beams = self._walk(
                beams,
                valid_queries.select("query_id", start_points.alias("adjacent")),
                metrics["queries"],
                beam,
            )
            top_points = F.arrays_zip(
                *(F.slice(name, 1, count + 1) for name in ("nearest", "distances"))
            )
            results = materialize_step(
                self._rows(
                    beams.select(
                        "query_id", F.inline(top_points).alias("point", "score")
                    ),
                    count,
                )
            )
            if (
                beam >= self.points.count
                or compute_recall(results, ground_truth) >= search.min_recall
            ):
                return results
            beam *= 2

    def _walk(
        self, beams: DataFrame, candidates: DataFrame, queries: int, beam: int
    ) -> DataFrame:
        """Run beam search from each query's `adjacent` candidates until no beam has an unvisited point."""
        estimated_candidates = queries * (beam + 2 * self.degree)
        while True:
            num_buckets = compute_num_groups(
                beams,
                (estimated_candidates + queries * beam) * self.points.dimensions,
                BUCKET_COMPONENTS,
            )
            next_beams = self._hop(beams, candidates, beam, num_buckets)
            beams, metrics = materialize_step_with_metrics(
                next_beams, fresh=F.sum(F.size("fresh"))
            )
            if not metrics["fresh"]:
                return beams
            candidates = self._look_around(beams, metrics["fresh"])
            estimated_candidates = metrics["fresh"] * 2 * self.degree

    def _look_around(self, beams: DataFrame, fresh: int) -> DataFrame:
        """Return the points `adjacent` to each query's frontier. Entry points and hubs are in most beams, skewing the join."""
        frontier = beams.select("query_id", F.explode("fresh").alias("point"))
        if fresh <= SMALL_FRONTIER:
            return frontier.join(self.graph, "point").drop("point")
        return lookup(
            frontier, self.graph, ["point"], "inner", spread_by="query_id"
        ).drop("point")

    def _hop(
        self, beams: DataFrame, candidates: DataFrame, beam: int, num_buckets: int
    ) -> DataFrame:
        """Score the candidates and update each beam; `fresh` lists its points that were not `visited` before.

        Each query retains up to `2 * beam` of its `nearest` points, so a wider search can resume from this state.
        """
        dimensions = self.points.dimensions
        precision = self.points.precision

        def update_beams(rows: pa.Table, serialized_points: pa.Table) -> pa.Table:
            state_rows = rows.filter(rows["vector"].is_valid()).sort_by("query_id")
            candidate_ids = rows["adjacent"]
            points = deserialize_points(serialized_points, dimensions, precision)
            queries = as_matrix(state_rows["vector"], dimensions)
            query_indices = np.searchsorted(
                state_rows["query_id"].to_numpy(), rows["query_id"].to_numpy()
            )
            query_indices = np.repeat(query_indices, list_lengths(candidate_ids))
            point_indices = points.rows_of(candidate_ids)
            all_query_indices = np.concatenate(
                [parent_indices(list_lengths(state_rows["nearest"])), query_indices]
            )
            ids = np.concatenate(
                [flat_values(state_rows["nearest"]), points.ids[point_indices]]
            )
            distances = np.append(
                flat_values(state_rows["distances"]),
                _distances(queries, query_indices, points.vectors, point_indices),
            )
            visited = np.concatenate(
                [flat_values(state_rows["visited"]), np.zeros(len(point_indices), bool)]
            )

            top_indices = nearest_distinct_indices(
                all_query_indices, reindex_ids(ids), distances, 2 * beam
            )
            offsets = lengths_to_offsets(
                np.bincount(all_query_indices[top_indices], minlength=len(state_rows))
            )
            in_beam = (
                np.arange(len(top_indices)) - offsets[all_query_indices[top_indices]]
                < beam
            )
            in_frontier = in_beam & ~visited[top_indices]
            beam_values = (
                ids[top_indices],
                distances[top_indices],
                visited[top_indices] | in_beam,
            )
            beam_columns = {
                name: to_list_array(values, offsets)
                for name, values in zip(_BEAM_COLUMNS, beam_values)
            }
            frontier = to_list_array(
                ids[top_indices[in_frontier]], lengths_to_offsets(in_frontier)[offsets]
            )
            return pa.table(
                {
                    "query_id": state_rows["query_id"],
                    "vector": state_rows["vector"],
                    **beam_columns,
                    "fresh": frontier,
                }
            )

        state = beams.select("query_id", "vector", *_BEAM_COLUMNS)
        by_bucket = (
            union_all([state, candidates])
            .withColumn("bucket", bucket_expr("query_id", num_buckets))
            .groupBy("bucket")
        )
        num_point_buckets = max(
            num_buckets, self.points.count * dimensions // BUCKET_COMPONENTS
        )
        candidate_points = self.points.send(by_bucket, "adjacent", num_point_buckets)
        schema = state.withColumn("fresh", F.col("nearest")).schema.toNullable()
        return by_bucket.cogroup(candidate_points.groupBy("bucket")).applyInArrow(
            update_beams, schema
        )

    def _brute_force(self, sampled_queries: DataFrame, count: int) -> DataFrame:
        """Find the exact `count` nearest points in each batch of the index, for a bounded set of queries."""
        dimensions = self.points.dimensions
        sample = sampled_queries.toArrow()
        query_ids = sample["query_id"].to_numpy()
        queries = as_matrix(sample["vector"], dimensions)

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["point"].to_numpy()
                matrix = as_matrix(batch["vector"], dimensions)
                for query_index, query_id in enumerate(query_ids):
                    scores = _distances(
                        queries,
                        np.full(len(ids), query_index),
                        matrix,
                        np.arange(len(ids)),
                    )
                    top_indices = np.flatnonzero(scores <= np.sort(scores)[:count][-1])
                    query_id_column = np.full(len(top_indices), query_id)
                    yield pa.record_batch(
                        {
                            "query_id": query_id_column,
                            "point": ids[top_indices],
                            "score": scores[top_indices],
                        }
                    )

        return materialize_step(
            self.points.table.mapInArrow(
                scan_batches, "query_id long, point long, score double"
            )
        )

    def _rows(self, nearest_points: DataFrame, count: int) -> DataFrame:
        """Expand each query's nearest points to their source rows and rank them. Only a point's smallest ids can qualify."""
        member_rank = F.row_number().over(Window.partitionBy("point").orderBy("vec_id"))
        top_members = self.points.members.withColumn("seniority", member_rank).filter(
            F.col("seniority") <= count + 1
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return (
            lookup(nearest_points, top_members.drop("seniority"), ["point"], "inner")
            .filter(F.col("vec_id") != F.col("query_id"))
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(F.col("rank") <= count)
        )


def _distances(
    queries: np.ndarray, askers: np.ndarray, vectors: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(rows))
    for start in range(0, len(rows), _PAIRS_PER_PASS):
        chunk = slice(start, start + _PAIRS_PER_PASS)
        diffs = queries[askers[chunk]] - vectors[rows[chunk]]
        distances[chunk] = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
    return distances


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth (`query_id`, `vec_id`) pairs in `results`, or 1 if the ground truth is empty."""
    hits = ground_truth.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]
