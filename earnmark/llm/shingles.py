"""Word shingles of a corpus, ranked by document frequency.

One row per shingle would shuffle several times the corpus size. Instead, texts are hash-partitioned
into blocks and shingles into buckets. Each block emits partial counts per bucket, keyed by packed
four-byte fingerprints; each bucket sums them and returns ranks only for shingles that occur more
than once. A shingle present in every document therefore costs one entry per block. Fingerprint
collisions overestimate a count, which may make a filter less selective but never drops a shingle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnmark.llm.batches import (
    pack_binary,
    dictionary_encode_words,
    hash_words,
    pack_by_bucket,
    mix_hashes,
    unpack_binary,
)
from earnmark.llm.steps import TEXT_KEY, compute_num_groups, text_key

WHITESPACE = b" \t\n\v\f\r"
TEXT_BYTES_PER_BLOCK = 6 << 20
TEXT_BYTES_PER_BUCKET = 12 << 20
_ROW_BYTES = 64
# Counts are ranked on a log scale so that a rank and a 55-bit hash fit in one integer.
_RANKS_PER_DOUBLING = 6
_HASH_BITS = 55
_MESSAGE_SCHEMA = "bucket long, asker long, fingerprints binary"


def build_ranked_shingle_sets(
    docs: DataFrame, width: int, min_shared_percent: int
) -> DataFrame:
    """Return `doc_id`, the text key, the shingle set `size`, `shared` and `digest` for each row.

    `shared` lists the shingles that also occur in other documents, as integers that sort rarest
    first. It is null if they make up less than `min_shared_percent` of the set, or the id is null.
    Two non-null `digest` values are equal if and only if their shingle sets are equal.
    """
    text = F.coalesce("text", F.lit(""))
    total_bytes = (
        docs.agg(F.sum(F.octet_length(text).cast("long") + _ROW_BYTES)).first()[0] or 0
    )
    num_blocks, num_buckets = (
        compute_num_groups(docs, total_bytes, size)
        for size in (TEXT_BYTES_PER_BLOCK, TEXT_BYTES_PER_BUCKET)
    )
    keyed_docs = docs.select("doc_id", text_key(), text.alias("text"))
    # Both passes over the blocks reuse the same shuffle.
    by_block = keyed_docs.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", TEXT_KEY), F.lit(num_blocks))
    ).groupBy("block")

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(block, width, num_buckets)

    def rank_shingles(block: pa.Table, shared_ranks: pa.Table) -> pa.Table:
        return _rank_block_shingles(
            block, shared_ranks, width, num_buckets, min_shared_percent
        )

    partial_counts = by_block.applyInArrow(
        count_shingles, f"{_MESSAGE_SCHEMA}, counts binary"
    )
    shared_ranks = partial_counts.groupBy("bucket").applyInArrow(
        _rank_shared_fingerprints, f"{_MESSAGE_SCHEMA}, ranks binary"
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return by_block.cogroup(shared_ranks.groupBy("asker")).applyInArrow(
        rank_shingles,
        f"doc_id {id_type}, {TEXT_KEY} long, size long, shared array<long>, digest binary",
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes. A text shorter than `width` words is one shingle."""
    words, word_ids, offsets = dictionary_encode_words(
        pc.ascii_lower(texts), WHITESPACE
    )
    return list(
        map(
            partial(shingle_set, width=width),
            np.split(hash_words(words)[word_ids], offsets[1:-1]),
        )
    )


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes for one sequence of word hashes."""
    if not len(words):
        return words
    num_shingles = max(1, len(words) - width + 1)
    hashes = np.zeros(num_shingles, np.uint64)
    for offset in range(min(width, len(words))):
        hashes = mix_hashes(hashes + words[offset : offset + num_shingles])
    hashes.sort()
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def _pack_shingle_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each shingle's bucket id (high 32 bits) and fingerprint (low 32 bits) into one integer."""
    return (hashes % np.uint64(num_buckets << 32)).view(np.int64)


def _count_block_shingles(block: pa.Table, width: int, num_buckets: int) -> pa.Table:
    hashes = np.concatenate(compute_shingle_sets(block["text"].combine_chunks(), width))
    keys, counts = np.unique(
        _pack_shingle_keys(hashes, num_buckets), return_counts=True
    )
    partial_counts = pack_by_bucket(
        keys >> 32, fingerprints=keys.astype(np.uint32), counts=counts.astype(np.uint32)
    )
    return partial_counts.add_column(
        1, "asker", pa.repeat(block["block"][0], len(partial_counts))
    )


def _rank_shared_fingerprints(bucket: pa.Table) -> pa.Table:
    fingerprints, offsets = unpack_binary(bucket["fingerprints"], np.uint32)
    _, inverse_indices = np.unique(fingerprints, return_inverse=True)
    doc_freqs = np.bincount(
        inverse_indices, unpack_binary(bucket["counts"], np.uint32)[0]
    )[inverse_indices]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    ranks = (
        (np.log2(doc_freqs[shared_indices]) * _RANKS_PER_DOUBLING)
        .clip(max=255)
        .astype(np.uint8)
    )
    offsets = np.searchsorted(shared_indices, offsets)
    return (
        bucket.select(["bucket", "asker"])
        .append_column(
            "fingerprints", pack_binary(fingerprints[shared_indices], offsets)
        )
        .append_column("ranks", pack_binary(ranks, offsets))
    )


def _rank_block_shingles(
    block: pa.Table,
    shared_ranks: pa.Table,
    width: int,
    num_buckets: int,
    min_shared_percent: int,
) -> pa.Table:
    shingle_sets = compute_shingle_sets(block["text"].combine_chunks(), width)
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    fingerprints, offsets = unpack_binary(shared_ranks["fingerprints"], np.uint32)
    lookup_keys = (
        np.repeat(shared_ranks["bucket"].to_numpy() << 32, np.diff(offsets))
        | fingerprints
    )
    rank_indices = pc.index_in(
        _pack_shingle_keys(np.concatenate(shingle_sets), num_buckets),
        pa.array(lookup_keys),
    )
    ranks = (
        pa.array(unpack_binary(shared_ranks["ranks"], np.uint8)[0])
        .take(rank_indices)
        .fill_null(0)
        .to_numpy()
    )

    shared_shingles, digests = [], []
    for hashes, doc_ranks, has_id in zip(
        shingle_sets,
        np.split(ranks, np.cumsum(sizes)),
        block["doc_id"].is_valid().to_numpy(),
    ):
        keys = None
        if (
            has_id
            and 100 * np.count_nonzero(doc_ranks)
            >= min_shared_percent * len(hashes)
            > 0
        ):
            keys = np.sort(
                (
                    doc_ranks.astype(np.int64) << _HASH_BITS
                    | (hashes >> 64 - _HASH_BITS).view(np.int64)
                )[doc_ranks > 0]
            )
        shared_shingles.append(keys)
        digests.append(
            xxhash.xxh3_128_digest(hashes)
            if keys is not None and doc_ranks.all()
            else None
        )
    return (
        block.select(["doc_id", TEXT_KEY])
        .append_column("size", pa.array(sizes))
        .append_column("shared", pa.array(shared_shingles, pa.list_(pa.int64())))
        .append_column("digest", pa.array(digests, pa.binary()))
    )
