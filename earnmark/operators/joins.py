"""Joins between a large, skewed fact table and a lookup table of unknown size."""

from collections.abc import Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.operators.sizing import fits_broadcast, fits_in_memory, is_estimated_small
from earnmark.scratch import materialize

HOT_KEY_MIN_SHARE = 0.002
HOT_KEY_SAMPLE_FRACTION = 0.01
HOT_KEY_MIN_SAMPLE_COUNT = 5
# Salts are hash-partitioned, so several per task are needed to even out collisions.
SALTS_PER_TASK = 8
MAX_SALTS = 4096

# The Bloom filter uses 64-bit words and three bits per key. Its false positive rate is 1% at 4 keys
# per word and 50% at 32, at which point it is no longer worth the cost.
MAX_FILTER_WORDS = 1 << 22
BLOOM_KEYS_PER_WORD = 4
BLOOM_MAX_KEYS_PER_WORD = 32

_SALT, _WORD, _BITS = "_salt", "_word", "_bits"
_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], list[int]]] = (
    WeakKeyDictionary()
)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, keeping one copy of the join keys. Set `nulls_match` for a null-safe join."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def hot_key_hashes(frame: DataFrame, *key_sets: Sequence[str]) -> list[list[int]]:
    """Return the hashes of the hot (skewed) keys for each set of key columns.

    Keys are counted in one pass over a sample. A key is hot if it has at least half of an average
    task's share of the rows and at least `HOT_KEY_MIN_SHARE`, which bounds the number of hot keys.
    The hashes only affect partitioning, never results. They are cached for the lifetime of the
    DataFrame to avoid repeated scans in iterative jobs.
    """
    cached_hashes = _hot_key_cache.setdefault(frame, {})
    uncached_key_sets = [
        keys for keys in map(tuple, key_sets) if keys not in cached_hashes
    ]
    if uncached_key_sets:
        min_share = max(HOT_KEY_MIN_SHARE, 0.5 / _get_shuffle_partitions(frame))
        # The trailing constant is counted along with the keys to get the sample size.
        hashes = F.array(
            *(F.xxhash64(*keys) for keys in uncached_key_sets), F.lit(0).cast("long")
        )
        sample = frame.select(hashes.alias("hashes")).sample(
            HOT_KEY_SAMPLE_FRACTION, seed=1
        )
        counts = (
            sample.select(F.posexplode("hashes").alias("which", "hash"))
            .groupBy("which", "hash")
            .count()
        )
        frequent_keys = counts.filter(
            F.col("count") >= HOT_KEY_MIN_SAMPLE_COUNT
        ).orderBy(F.desc("count"))
        top_keys = frequent_keys.take(int(len(uncached_key_sets) / min_share) + 1)
        for index, keys in enumerate(uncached_key_sets):
            cached_hashes[keys] = [
                r.hash
                for r in top_keys
                if r.which == index and r["count"] >= min_share * top_keys[0]["count"]
            ]
    return [cached_hashes[tuple(keys)] for keys in key_sets]


def _get_shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup(
    facts: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    skew_from: DataFrame | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Join `facts` to the lookup table `side`, using a broadcast or salted join to handle skew.

    `side` is broadcast if it is small both on disk and in memory. Otherwise both tables are shuffled,
    with each hot key's fact rows salted and its lookup rows replicated for every salt.

    The salt is a hash of the `spread_by` column, which allows predicate pushdown through the join.
    Without `spread_by`, it is based on the partition id, which distributes even identical rows.

    `skew_from` is a DataFrame with the same keys that is cheaper than `facts` to scan for hot keys.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"a lookup must be one of {_LOOKUP_JOIN_TYPES}, not {how!r}")
    if any(facts.schema[key].dataType != side.schema[key].dataType for key in keys):
        raise ValueError(
            f"both sides are hashed on {', '.join(keys)}, so they need the same types"
        )
    if is_estimated_small(side):
        if fits_in_memory(side):
            return join_on(facts, F.broadcast(side), keys, how, nulls_match)
        # Force a sort-merge join, or Spark would still broadcast based on its size estimate.
        side = side.hint("merge")

    (hot_hashes,) = hot_key_hashes(facts if skew_from is None else skew_from, keys)
    if not hot_hashes:
        return join_on(facts, side, keys, how, nulls_match)
    num_salts = min(
        MAX_SALTS, _get_shuffle_partitions(facts) * SALTS_PER_TASK // len(hot_hashes)
    )
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    salt_source = F.xxhash64(spread_by) if spread_by else F.spark_partition_id()
    salted = facts.withColumn(
        _SALT,
        F.when(is_hot, F.pmod(salt_source, F.lit(num_salts)).cast("int")).otherwise(0),
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated = side.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))
    return join_on(salted, replicated, [*keys, _SALT], how, nulls_match).drop(_SALT)


def join_master_tables(
    sales: DataFrame, how: str = "left", **masters: DataFrame
) -> DataFrame:
    """Join master tables, passed as `join_key=table`, to `sales`, which must have an `amount` column.

    To avoid shuffling `sales`, a master table is broadcast whenever its measured size fits, even
    above Spark's auto-broadcast threshold. The remaining tables share one scan for hot keys.
    """
    shuffle_keys = [
        key for key, master in masters.items() if not fits_broadcast(master)
    ]
    hot_key_hashes(sales, *([key] for key in shuffle_keys))
    joined = sales
    for key, master in masters.items():
        if key in shuffle_keys:
            joined = lookup(
                joined, master, [key], how, skew_from=sales, spread_by="amount"
            )
        else:
            joined = joined.join(F.broadcast(master), key, how)
    return joined


class BloomFilterSplit(NamedTuple):
    """Rows split by a Bloom filter: `candidates` may match a key, while `others` definitely do not."""

    candidates: DataFrame
    others: DataFrame


def sparse_lookup(
    facts: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    sifted: BloomFilterSplit | None = None,
) -> DataFrame:
    """Run a `lookup` against a table that few fact rows match, such as the ids in a batch of changes.

    If `side` is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only
    the fact rows that pass it are shuffled. The filter is capped at `MAX_FILTER_WORDS` rows and is
    skipped if `side` would saturate it. Left and anti joins scan `facts` twice: once for the
    candidates and once for the remaining rows.

    Lookups against the same `side` can share a precomputed split with materialized candidates via
    `sifted`. Hot keys are then detected in the candidates, and `facts` is only scanned for the rest.
    """
    split = sifted or split_by_bloom_filter(facts, side, keys)
    if split is None:
        return lookup(facts, side, keys, how, nulls_match)
    joined = lookup(
        split.candidates,
        side,
        keys,
        how,
        nulls_match,
        skew_from=None if sifted else facts,
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(split.others, allowMissingColumns=True)


def split_by_bloom_filter(
    facts: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    side_count: int | None = None,
) -> BloomFilterSplit | None:
    """Split `facts` using a Bloom filter of the keys in `side`, or return None if `side` is too small or too large.

    Pass `side_count` to skip counting `side` when its row count is already known.
    """
    if is_estimated_small(side):
        return None
    side_count = side.count() if side_count is None else side_count
    if not 0 < side_count <= MAX_FILTER_WORDS * BLOOM_MAX_KEYS_PER_WORD:
        return None

    word_idx, bitmask = _place_in_filter(
        keys, min(MAX_FILTER_WORDS, side_count // BLOOM_KEYS_PER_WORD + 1)
    )
    bloom_filter = materialize(
        side.groupBy(word_idx.alias(_WORD)).agg(F.bit_or(bitmask).alias(_BITS))
    )

    probed = facts.withColumn(_WORD, word_idx).join(
        F.broadcast(bloom_filter), _WORD, "left"
    )
    may_match = F.coalesce(_BITS, F.lit(0)).bitwiseAND(bitmask) == bitmask
    return BloomFilterSplit(
        probed.filter(may_match).select(*facts.columns),
        probed.filter(~may_match).select(*facts.columns),
    )


def _place_in_filter(keys: Sequence[str], words: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and three-bit mask, derived from different parts of one hash."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6, 12)
    )
    return F.shiftrightunsigned(key_hash, 18) % words, first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)
