"""Validation and deduplication of embedding vectors."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from earnmark.llm.batches import flat_values, pack_by_bucket, unpack_binary
from earnmark.llm.steps import materialize_step, materialize_step_with_metrics
from earnmark.operators.joins import lookup

# A multiplicative hash whose products fit in 64 bits, so Spark and NumPy assign an id to the same bucket.
_PRIME, _MULTIPLIER = 2**31 - 1, 1_583_458_089


@dataclass(frozen=True)
class Points:
    """Deduplicated vectors. Identical vectors form one point, identified by their minimum `vec_id`.

    `table` has `point`, `vector` and `copies`; `members` maps every valid `vec_id` to its `point`.
    """

    table: DataFrame
    members: DataFrame
    count: int
    dimensions: int

    @classmethod
    def of(cls, embeddings: DataFrame) -> "Points":
        """Build points from `select_valid_vectors`, using the most common embedding length."""
        length_counts = (
            embeddings.filter(_is_valid_embedding())
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        most_common = length_counts.orderBy(F.desc("count"), "length").first()
        dimensions = most_common["length"] if most_common else 0
        valid_vectors = select_valid_vectors(embeddings, dimensions)
        distinct_vectors = valid_vectors.groupBy("vector").agg(
            F.min("vec_id").alias("point"), F.count("*").alias("copies")
        )
        table, metrics = materialize_step_with_metrics(
            distinct_vectors, points=F.count("*")
        )
        members = lookup(
            valid_vectors.select("vec_id", vector_key()),
            table.select("point", vector_key()),
            ["key"],
        )
        return cls(
            table, materialize_step(members.drop("key")), metrics["points"], dimensions
        )

    def send(
        self,
        by_bucket: GroupedData,
        ids_column: str,
        num_shards: int,
        radii: DataFrame | None = None,
    ) -> DataFrame:
        """Fetch the vectors of the points each `bucket` lists in `ids_column`, and their `radius` if given.

        The join hash-partitions the points into `num_shards` shards. Each bucket sends one request
        of distinct ids per shard, and each response is packed into one row for `deserialize_points`.
        """
        dimensions = self.dimensions
        dtype = self.precision

        def build_requests(rows: pa.Table) -> pa.Table:
            ids = pc.unique(pc.list_flatten(rows[ids_column])).to_numpy()
            return pack_by_bucket(
                compute_bucket_ids(ids, num_shards),
                askers=np.full_like(ids, rows["bucket"][0].as_py()),
                points=ids,
            )

        def build_responses(requests: pa.Table, shard: pa.Table) -> pa.Table:
            requesting_buckets, ids = (
                unpack_binary(requests[name], np.int64)[0]
                for name in ("askers", "points")
            )
            row_indices = pc.index_in(ids, shard["point"].combine_chunks()).to_numpy()
            return pack_by_bucket(
                requesting_buckets,
                points=ids,
                radii=shard["radius"].fill_null(np.inf).to_numpy()[row_indices],
                vectors=as_matrix(shard["vector"], dimensions)
                .astype(dtype)
                .take(row_indices, axis=0),
            )

        sharded_points = self.table.select(
            "point", "vector", bucket_expr("point", num_shards).alias("home")
        )
        if radii is None:
            sharded_points = sharded_points.withColumn(
                "radius", F.lit(None).cast("float")
            )
        else:
            sharded_points = sharded_points.join(radii, "point", "left")
        requests = by_bucket.applyInArrow(
            build_requests, "bucket long, askers binary, points binary"
        )
        schema = "bucket long, points binary, radii binary, vectors binary"
        return (
            requests.groupBy("bucket")
            .cogroup(sharded_points.groupBy("home"))
            .applyInArrow(build_responses, schema)
        )

    @property
    def precision(self) -> type:
        """The NumPy dtype that stores the vector components losslessly."""
        return (
            np.float32
            if self.table.schema["vector"].dataType.elementType == FloatType()
            else np.float64
        )


class PointBatch(NamedTuple):
    """The points fetched for one bucket."""

    ids: np.ndarray
    radii: np.ndarray
    vectors: np.ndarray

    def rows_of(self, id_lists: pa.ChunkedArray) -> np.ndarray:
        """Return the row index in this batch of each point in the flattened `id_lists`."""
        return pc.index_in(pc.list_flatten(id_lists), pa.array(self.ids)).to_numpy()


def deserialize_points(
    responses: pa.Table, dimensions: int, vector_dtype: type
) -> PointBatch:
    """Deserialize the output of `Points.send` for one bucket."""
    dtypes = {"points": np.int64, "radii": np.float32, "vectors": vector_dtype}
    ids, radii, vectors = (
        unpack_binary(responses[name], dtype)[0] for name, dtype in dtypes.items()
    )
    return PointBatch(ids, radii, vectors.reshape(len(ids), dimensions))


def bucket_expr(column: str, num_buckets: int) -> Column:
    """Return an expression that assigns each id to a hash bucket."""
    return (F.pmod(column, F.lit(_PRIME)) * _MULTIPLIER % _PRIME % num_buckets).alias(
        "bucket"
    )


def compute_bucket_ids(ids: np.ndarray, num_buckets: int) -> np.ndarray:
    """Compute the same bucket ids as `bucket_expr` in NumPy, for use inside a task."""
    return ids % _PRIME * _MULTIPLIER % _PRIME % num_buckets


def select_valid_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """Return `vec_id` and `vector` for the rows with a non-null id and a valid `embedding`.

    An embedding is invalid if it is null, all zeros, the wrong length, or has a null or non-finite
    component. Rows are deduplicated by id, keeping the lexicographically greatest valid vector.
    """
    valid_embeddings = embeddings.filter(
        _is_valid_embedding() & (F.size("embedding") == dimensions)
    )
    return valid_embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("vector")
    )


def vector_key() -> Column:
    """Return a 128-bit hash of `vector` for use as a join key."""
    return F.struct(
        *(F.xxhash64(F.lit(half), "vector").alias(half) for half in ("upper", "lower"))
    ).alias("key")


def _is_valid_embedding() -> Column:
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    return (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return flat_values(vectors).astype(np.float64).reshape(len(vectors), dimensions)
