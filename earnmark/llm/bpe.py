"""Vectorized byte-pair encoding (BPE) and decoding.

The symbols of a block's distinct words are stored in one flat array. Each round merges the lowest-rank
adjacent pair in every word. Ranks are looked up by binary search over the sorted merge keys.
"""

import json
import re
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from earnmark.llm.batches import (
    add_batched_columns,
    to_list_array,
    as_strings,
    bounded_slices,
    code_points,
    dictionary_encode_chunks,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
)

SYMBOLS_PER_BATCH = 1 << 18
MEMO_BYTES = 32 << 20

# The last byte of each whitespace character. Splitting after one could break up a whitespace run.
_WHITE_SPACE_ENDS = bytes(
    {
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    }
)
_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode mapping: visible characters map to themselves, the rest to U+0100 and up."""
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


class MergeTable:
    """Ranked BPE merge rules, each mapping a pair of token ids to a merged token id."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        order = np.argsort(keys)
        # Append a sentinel key so that binary search results are always in bounds.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges to flattened, non-empty words. Return flat tokens and per-word counts."""
        output_starts = lengths_to_offsets(lengths)[:-1]
        tokens = np.empty_like(symbols)
        token_counts = np.zeros_like(lengths)
        active_words = np.arange(len(lengths))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active_words):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            done = min_ranks == _NO_MERGE
            drop_mask = np.repeat(done, lengths)
            tokens[concat_ranges(output_starts[active_words[done]], lengths[done])] = (
                symbols[drop_mask]
            )
            token_counts[active_words[done]] = lengths[done]

            positions = _drop_overlapping_pairs(
                np.flatnonzero((ranks == np.repeat(min_ranks, lengths)) & ~drop_mask)
            )
            merged = self._merged[ranks[positions]]
            drop_mask[positions + 1] = True
            keep_indices = np.flatnonzero(~drop_mask)
            lengths = (lengths - np.diff(np.searchsorted(positions, offsets)))[~done]
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            active_words = active_words[~done]
            positions = np.searchsorted(keep_indices, positions)
            symbols[positions] = merged
            ranks[positions - 1] = self._rank(symbols[positions - 1], merged)
            ranks[positions] = self._rank(
                merged, symbols.take(positions + 1, mode="clip")
            )
        return tokens[concat_ranges(output_starts, token_counts)], token_counts


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in an overlapping run such as `aaaa`, starting from the left."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]


class BytePairCodec:
    """A byte-level BPE tokenizer loaded from `tokenizer.json`, with an optional end-of-word suffix.

    Each distinct chunk is split into words by the file's own normalizer and pre-tokenizer, since their
    Unicode tables are part of the tokenizer. They must not attach trailing spaces to a word.
    """

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        _require_supported(spec, path)
        tokenizer = Tokenizer.from_str(content)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )

        # Represent each special token as a one-character placeholder word outside the byte alphabet.
        alphabet = _byte_alphabet()
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._stand_ins = {
            token: chr(0x200 + i) for i, token in enumerate(special_tokens)
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._symbol_ids = np.zeros((2, 0x200 + len(special_tokens)), np.int32)
        self._symbol_ids[:, 0x200:] = list(special_tokens.values())
        for char in alphabet:
            self._symbol_ids[:, ord(char)] = vocabulary[char], vocabulary[char + suffix]

        self._restores_bytes = spec["decoder"] is not None
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if self._restores_bytes
                else token.encode()
            )
            for token, token_id in vocabulary.items()
            if token not in special_tokens
        } | {token_id: token.encode() for token, token_id in special_tokens.items()}
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._seen = pa.array([], pa.large_binary())
        self._seen_ids = pa.array([], pa.list_(pa.int32()))

    def _words(self, chunk: str) -> list[str]:
        if chunk in self._stand_ins:
            return [self._stand_ins[chunk]]
        if self._special.search(chunk):
            return [
                word
                for part in self._special.split(chunk)
                for word in self._words(part)
            ]
        normalized = (
            chunk if self._normalizer is None else self._normalizer.normalize_str(chunk)
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words = [self._words(chunk) for chunk in as_strings(chunks)]
        chars, lengths = code_points(list(chain.from_iterable(words)))
        is_word_end = np.zeros(len(chars), np.int8)
        is_word_end[np.cumsum(lengths) - 1] = 1
        tokens, token_counts = self._merges.apply(
            self._symbol_ids[is_word_end, chars], lengths
        )
        return to_list_array(
            tokens,
            lengths_to_offsets(token_counts)[
                lengths_to_offsets(np.fromiter(map(len, words), np.int64))
            ],
        )

    def _remember(self, chunks: pa.Array) -> None:
        """Encode and cache any uncached chunks, first clearing the cache if it exceeds `MEMO_BYTES`."""
        if self._seen.nbytes + self._seen_ids.nbytes > MEMO_BYTES:
            self._seen, self._seen_ids = self._seen[:0], self._seen_ids[:0]
        uncached = chunks.filter(pc.invert(pc.is_in(chunks, self._seen)))
        batches = bounded_slices(
            pc.binary_length(uncached).to_numpy(), SYMBOLS_PER_BATCH
        )
        self._seen_ids = pa.concat_arrays(
            [self._seen_ids, *(self._encode_chunks(uncached[b]) for b in batches)]
        )
        self._seen = pa.concat_arrays([self._seen, uncached])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks, chunk_indices, text_offsets = dictionary_encode_chunks(
            texts, never_after=_WHITE_SPACE_ENDS
        )
        self._remember(chunks)
        ids = self._seen_ids.take(pc.index_in(chunks, self._seen)).take(chunk_indices)
        return to_list_array(
            ids.flatten(), lengths_to_offsets(list_lengths(ids))[text_offsets]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
        token_lists = to_list_array(
            tokens.drop_null(),
            lengths_to_offsets(is_known)[lengths_to_offsets(list_lengths(ids))],
        )
        return pa.array(
            as_strings(
                pc.binary_join(token_lists, b"" if self._restores_bytes else b" ")
            ),
            pa.string(),
        )


def _require_supported(spec: dict, path: str) -> None:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        spec["model"]["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or (spec["decoder"] or last_step)["type"] != "ByteLevel"
        or any(spec["model"].get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
        or any(" " in token["content"] for token in spec["added_tokens"])
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


def encode_texts(
    docs_df: DataFrame, codec: BytePairCodec, keep: Sequence[str] | None = None
) -> DataFrame:
    """Tokenize the full `text` of each row into an `ids` column, without a shuffle.

    Null and empty texts produce an empty list. No special tokens are added, but any that appear in
    the text are mapped to their ids. Duplicate rows are preserved, and an existing `ids` column is
    replaced. `keep` limits which input columns are passed through.
    """
    return add_batched_columns(
        docs_df, "text", lambda texts: [codec.encode(texts)], "ids array<int>", keep
    )


def decode_ids(
    encoded_df: DataFrame, codec: BytePairCodec, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode the `ids` of each row into a `decoded` text column, without a shuffle.

    A tokenizer with a byte-level decoder restores the text; one without a decoder joins its tokens
    with spaces. Null lists produce an empty string, and null or unknown ids are skipped.
    """
    return add_batched_columns(
        encoded_df,
        "ids",
        lambda ids: [codec.decode(ids)],
        "decoded string",
        keep,
        1 << 20,
    )


def round_trip(
    docs_df: DataFrame, codec: BytePairCodec, keep: Sequence[str] | None = None
) -> DataFrame:
    """Combine `encode_texts` and `decode_ids`, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return add_batched_columns(
        docs_df,
        "text",
        encode_and_decode,
        "ids array<int>, decoded string",
        keep,
        2 << 20,
    )
