"""Join-based upserts that rewrite only the partitions containing the changed keys."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnmark import files
from earnmark.lake.tables import Batch, Table
from earnmark.operators.joins import (
    BloomFilterSplit,
    split_by_bloom_filter,
    sparse_lookup,
)
from earnmark.operators.sizing import bounded_task_size
from earnmark.scratch import materialize

BUCKET_BYTES_CONF = "spark.earnmark.bucketBytes"
BUCKET_BYTES = 256 << 20
_BYTES_PER_ID = 16
_PIECES_PER_BUCKET = 8


def choose_bucketing(table: Table, key: str, running_number: bool) -> dict[str, str]:
    """Choose a partitioning based on table size: unpartitioned, or a power-of-two number of buckets.

    Set `running_number` for keys that end in a sequence number. These are bucketed by range, so a
    batch of recent deals affects few buckets. All other keys are bucketed by hash.
    """
    bucket_bytes = int(table.spark.conf.get(BUCKET_BYTES_CONF, str(BUCKET_BYTES)))
    num_buckets = (
        1
        << (files.total_bytes(table.spark, table.location) // bucket_bytes).bit_length()
    )
    current = table.manifest().partitioning
    if num_buckets <= (
        2 * files.count_entries(table.spark, table.location) if current else 1
    ):
        return dict(current)
    bucket_expr = f"xxhash64({key})"
    if running_number:
        sequence_expr = (
            f"try_cast(regexp_extract(string({key}), '[0-9]{{1,18}}$', 0) AS BIGINT)"
        )
        bucket_expr = f"coalesce({sequence_expr} div {max(1, bucket_bytes // _BYTES_PER_ID)}, {bucket_expr})"
    return {"bucket": f"pmod({bucket_expr}, {num_buckets})"}


@dataclass(frozen=True)
class Touched:
    """The table buckets affected by a set of keys, and the `rows` to rewrite.

    `buckets` is None when the whole table is rewritten because it is small or needs rebucketing.
    """

    table: Table
    partitioning: dict[str, str]
    buckets: list[int] | None
    rows: DataFrame
    sifted: BloomFilterSplit | None = None

    @classmethod
    def by(
        cls, table: Table, keys_df: DataFrame, key: str, running_number: bool = False
    ) -> "Touched":
        """Find the buckets of an existing table affected by the `key` values in `keys_df`."""
        partitioning = choose_bucketing(table, key, running_number)
        if not partitioning or partitioning != table.manifest().partitioning:
            return cls(table, partitioning, None, table.read())
        buckets = keys_df.agg(F.collect_set(F.expr(partitioning["bucket"]))).first()[0]
        return cls(table, partitioning, buckets, table.read_partitions(buckets))

    def sifted_by(self, keys_df: DataFrame, key_count: int) -> "Touched":
        """Prefilter candidate rows with a Bloom filter so that `rows_of` and `upsert` can share them.

        The result is valid only for these keys. Skipped when the keys are small enough to broadcast.
        """
        split = split_by_bloom_filter(self.rows, keys_df, keys_df.columns, key_count)
        if split is None:
            return self
        # Small files let the joins read the candidates in small tasks.
        with bounded_task_size(self.rows):
            return replace(
                self,
                sifted=BloomFilterSplit(materialize(split.candidates), split.others),
            )

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the existing rows that match a single-column DataFrame of keys, using a null-safe join."""
        return sparse_lookup(
            self.rows,
            keys_df,
            keys_df.columns,
            "left_semi",
            nulls_match=True,
            sifted=self.sifted,
        )

    def upsert(
        self, keys_df: DataFrame, updates_df: DataFrame, batch: Batch | None = None
    ) -> None:
        """Replace all rows for the given keys with `updates_df`, deleting keys that have no new rows."""
        # Limit task size because a partitioned write sorts all of a task's rows first.
        with bounded_task_size(self.rows):
            unchanged_df = sparse_lookup(
                self.rows,
                keys_df,
                keys_df.columns,
                "left_anti",
                nulls_match=True,
                sifted=self.sifted,
            )
            if self.buckets is None:
                merged_df = unchanged_df.unionByName(
                    updates_df, allowMissingColumns=True
                )
                self.table.rewrite(self._gathered(merged_df), batch, self.partitioning)
            else:
                self.table.replace_partitions(
                    unchanged_df.unionByName(self._gathered(updates_df)),
                    self.buckets,
                    batch,
                )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by bucket to avoid every task writing a file to every bucket.

        Spark cannot split one task's shuffle output for a single key, and a whole row group of sequential
        keys maps to one bucket, so the shuffle key is salted.
        """
        if not self.partitioning:
            return df
        shuffle_keys = {
            "bucket": F.expr(self.partitioning["bucket"]),
            "_piece": F.pmod(F.xxhash64(*df.columns), F.lit(_PIECES_PER_BUCKET)),
        }
        return (
            df.withColumns(shuffle_keys)
            .hint("rebalance", *shuffle_keys)
            .drop(*shuffle_keys)
        )
