"""Iterative message passing over a bipartite graph, such as reps and products, without reshuffling edges.

Joining edges to node values would shuffle all edges, or broadcast all values, on every iteration.
Instead, each side's nodes are hash-partitioned into blocks whose edges are packed once and cached.
Each iteration then sends a node's value, without its id, once to each block containing a neighbour.
"""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earnmark.session import run_concurrently

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BLOCK = 2_500_000
# Smaller blocks are only used when cores would otherwise be idle.
MIN_EDGES_PER_BLOCK = 200_000

_PACKED_BLOCK_SCHEMA = "block int, ids array<string>, routes binary, node binary, slot binary, weight binary"


@dataclass(frozen=True)
class BipartiteGraph:
    """Packed edge blocks for both `sides` of a graph, keyed by each side's id column name."""

    sides: Mapping[str, DataFrame]
    blocks: int

    def gather(
        self,
        key: str,
        values: DataFrame,
        combine: Callable[..., Sequence],
        result_ddl: str,
    ) -> DataFrame:
        """Aggregate neighbour `values` into the `result_ddl` columns, with one row per node on side `key`.

        `values` must contain the id and non-null numeric values of every node on the other side.
        `combine` receives arrays with one entry per edge in a block: the zero-based node index, the edge
        weight and each neighbour value. It returns one array per output column, with one entry per node.
        """
        (other_key,) = self.sides.keys() - {key}
        return self._deliver(
            key,
            self._messages(other_key, values),
            _get_numpy_dtypes(values.drop(other_key)),
            combine,
            result_ddl,
        )

    def round_trip(
        self,
        key: str,
        values: DataFrame,
        answer: Callable[..., np.ndarray],
        combine: Callable[..., Sequence],
        result_ddl: str,
    ) -> DataFrame:
        """Send `values` from side `key` to the other side and `gather` the replies.

        `answer` receives the same arrays as `combine` and returns one double per node. Replies are sent
        from the block that computes them, so the other side is neither materialized nor shuffled.
        """
        (other_key,) = self.sides.keys() - {key}
        dtypes = _get_numpy_dtypes(values.drop(key))

        def reply(block: pa.Table, messages: pa.Table) -> pa.Table:
            return _build_messages(
                block,
                {
                    "answer": answer(
                        *_gather_neighbour_values(block, messages, dtypes)
                    ).astype(np.float64)
                },
            )

        replies = self._dispatch(
            self.sides[other_key], self._messages(key, values), reply, ["answer"]
        )
        return self._deliver(key, replies, [np.float64], combine, result_ddl)

    def _deliver(
        self,
        key: str,
        messages: DataFrame,
        dtypes: Sequence[type],
        combine: Callable[..., Sequence],
        result_ddl: str,
    ) -> DataFrame:
        schema = StructType.fromDDL(f"{key} string, {result_ddl}")
        arrow_schema = to_arrow_schema(schema)

        def receive(block: pa.Table, block_messages: pa.Table) -> pa.Table:
            combined = combine(*_gather_neighbour_values(block, block_messages, dtypes))
            return pa.table(
                [pc.list_flatten(block["ids"]), *combined], arrow_schema.names
            ).cast(arrow_schema)

        edges = self.sides[key].drop("routes").groupBy("block")
        return edges.cogroup(messages.groupBy("block")).applyInArrow(receive, schema)

    def _messages(self, key: str, values: DataFrame) -> DataFrame:
        """Build messages from each `source` block on side `key` to each target `block`, with values in id order."""
        value_columns = values.drop(key).columns

        def send(block: pa.Table, rows: pa.Table) -> pa.Table:
            rows = rows.take(pc.index_in(pc.list_flatten(block["ids"]), rows[key]))
            return _build_messages(
                block, {name: rows[name].to_numpy() for name in value_columns}
            )

        partitioned = values.withColumn(
            "block", _block_id_expr(key, self.blocks)
        ).repartitionById(self.blocks, "block")
        return self._dispatch(
            self.sides[key].select("block", "ids", "routes"),
            partitioned,
            send,
            value_columns,
        )

    def _dispatch(
        self, side: DataFrame, rows: DataFrame, send: Callable, names: Sequence[str]
    ) -> DataFrame:
        schema = ", ".join(
            ["block int, source int", *(f"{name} binary" for name in names)]
        )
        messages = (
            side.groupBy("block")
            .cogroup(rows.groupBy("block"))
            .applyInArrow(send, schema)
        )
        return messages.repartitionById(self.blocks, "block")


@contextmanager
def packed_graph(
    edges: DataFrame, keys: Sequence[str], weight: str
) -> Iterator[BipartiteGraph]:
    """Yield a cached graph built from materialized edges with two non-null string ids and an integer `weight`.

    Materialize any gathered results before leaving the `with` block. Nodes are indexed in id order,
    so blocks lost to an executor failure are recomputed deterministically.
    """
    spark = edges.sparkSession
    edge_count = edges.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, edge_count // MIN_EDGES_PER_BLOCK
    )
    num_blocks = max(2, parallelism, edge_count // EDGES_PER_BLOCK)

    def pack_side(key: str, other_key: str) -> DataFrame:
        with_block_id = edges.select(
            key,
            other_key,
            F.col(weight).cast("long"),
            _block_id_expr(key, num_blocks).alias("block"),
        )
        partitioned = with_block_id.repartitionById(num_blocks, "block").withColumn(
            "peer", _block_id_expr(other_key, num_blocks)
        )
        packed = partitioned.groupBy("block").applyInArrow(
            _pack_block, _PACKED_BLOCK_SCHEMA
        )
        return packed.repartitionById(num_blocks, "block").persist(
            StorageLevel.DISK_ONLY
        )

    sides = {key: pack_side(key, other_key) for key, other_key in (keys, keys[::-1])}
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        run_concurrently(spark, *(side.count for side in sides.values()))
        yield BipartiteGraph(sides, num_blocks)
    finally:
        for side in sides.values():
            side.unpersist()


def _block_id_expr(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int")


def _get_numpy_dtypes(df: DataFrame) -> list[type]:
    return [field.type.to_pandas_dtype() for field in to_arrow_schema(df.schema)]


def _build_messages(block: pa.Table, values: Mapping[str, np.ndarray]) -> pa.Table:
    """Serialize a block's node values into one message per block containing their neighbours."""
    peer_block, node_idx = np.divmod(
        _unpack_array(block["routes"], np.int64), len(block["ids"][0])
    )
    target_blocks, offsets = np.unique(peer_block, return_index=True)
    messages = {
        "block": target_blocks.astype(np.int32),
        "source": pa.repeat(block["block"][0], len(target_blocks)),
    }
    for name, column in values.items():
        messages[name] = [
            chunk.tobytes() for chunk in np.split(column[node_idx], offsets[1:])
        ]
    return pa.table(messages)


def _gather_neighbour_values(
    block: pa.Table, messages: pa.Table, dtypes: Sequence[type]
) -> tuple[np.ndarray, ...]:
    """Return the node index, weight and received neighbour values for each edge in a block."""
    node_idx, slot = (_unpack_array(block[name], np.int32) for name in ("node", "slot"))
    payloads = messages.sort_by("source").columns[2:]
    values = (
        _unpack_array(payload, dtype)[slot] for payload, dtype in zip(payloads, dtypes)
    )
    return node_idx.astype(np.int64), _unpack_array(block["weight"], np.int64), *values


def _pack_block(edges: pa.Table) -> pa.Table:
    """Pack a block into one row. An edge's `slot` indexes its neighbour in the messages, sorted by block and id."""
    (ids, node_idx), (neighbour_ids, neighbour_idx) = _factorize_ids(
        edges[0]
    ), _factorize_ids(edges[1])
    peer_block = edges["peer"].to_numpy().astype(np.int64)
    block_by_neighbour = np.zeros(len(neighbour_ids), np.int64)
    block_by_neighbour[neighbour_idx] = peer_block
    slot = np.argsort(np.argsort(block_by_neighbour, kind="stable"))[neighbour_idx]
    order = np.argsort(node_idx * len(neighbour_ids) + slot)
    arrays = {
        "routes": np.sort(pc.unique(peer_block * len(ids) + node_idx).to_numpy()),
        "node": node_idx[order].astype(np.int32),
        "slot": slot[order].astype(np.int32),
        "weight": edges[2].to_numpy()[order],
    }
    header = {
        "block": edges["block"][:1],
        "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
    }
    return pa.table(
        header | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _factorize_ids(ids: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct ids and each input id's index into them."""
    encoded = ids.combine_chunks().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    return encoded.dictionary.take(order), np.argsort(order)[encoded.indices.to_numpy()]


def _unpack_array(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)
