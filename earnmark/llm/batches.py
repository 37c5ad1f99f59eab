"""Arrow and NumPy helpers for processing size-limited row blocks and flattened lists within tasks."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earnmark.llm.steps import unique_column_name

BLOCK_SIZE = 4 << 20


def add_batched_columns(
    df: DataFrame,
    input_col: str,
    compute: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    new_columns_ddl: str,
    keep: Sequence[str] | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the columns in `new_columns_ddl`, computed from a text or list column without a shuffle.

    `compute` receives about `block_size` bytes or elements per call; values are never split. Only the
    columns in `keep` (default: all) are passed through. New columns replace existing ones of the same name.
    """
    new_fields = StructType.fromDDL(new_columns_ddl)
    source_col = unique_column_name(df, "_source")
    drop_cols = [name for name in df.columns if keep is not None and name not in keep]
    input_df = df.withColumn(source_col, F.col(input_col)).drop(
        *drop_cols, *new_fields.names
    )
    schema = StructType([*input_df.schema.fields[:-1], *new_fields])
    names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(source_col)
            sizes = (
                pc.list_value_length(values)
                if pa.types.is_nested(values.type)
                else pc.binary_length(values)
            )
            for row_slice in bounded_slices(sizes.fill_null(0).to_numpy(), block_size):
                *passthrough, block = batch[row_slice].columns
                yield pa.record_batch([*passthrough, *compute(block)], names=names)

    return input_df.mapInArrow(process_batches, schema)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values (or rows of values) between consecutive offsets into an Arrow binary array."""
    item_bytes = values.itemsize * math.prod(values.shape[1:])
    return _split_bytes(values.ravel().view(np.uint8), offsets * item_bytes).cast(
        pa.binary()
    )


def unpack_binary(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column created by `pack_binary` into flat values and offsets."""
    data, offsets = flat_bytes(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack entries into one row per `bucket`, which shuffles much faster than individual rows."""
    order = np.argsort(buckets, kind="stable")
    unique_buckets, sizes = np.unique(buckets, return_counts=True)
    packed = {
        name: pack_binary(values.take(order, axis=0), lengths_to_offsets(sizes))
        for name, values in columns.items()
    }
    return pa.table({"bucket": unique_buckets, **packed})


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def flat_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten the lists into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the strings and the length of each string."""
    flat = np.frombuffer("".join(strings).encode("utf-32-le"), np.int32)
    return flat, np.fromiter(map(len, strings), np.int64, len(strings))


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]


def dictionary_encode_chunks(
    texts: pa.Array, never_after: bytes = b" "
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts losslessly before each space, unless it follows a byte in `never_after`.

    Returns the distinct chunks, the dictionary index of each chunk, and the offsets of each text.
    """
    data, offsets = flat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & _not_in(data[:-1], never_after)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = _split_bytes(data, boundaries).dictionary_encode()
    return (
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def dictionary_encode_words(
    texts: pa.Array, separators: bytes
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words on ASCII `separators`.

    Returns the distinct words, the dictionary index of each word, and the offsets of each text.
    """
    data, offsets = flat_bytes(texts)
    in_word = _not_in(data, separators)
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    starts = np.flatnonzero(in_word & after_boundary[:-1])
    word_bytes = data[in_word]
    word_offsets = np.append(
        np.flatnonzero(after_boundary[:-1][in_word]), len(word_bytes)
    )
    words = _split_bytes(word_bytes, word_offsets).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    raw = words.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values so that hashes can be chained by addition."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _not_in(data: np.ndarray, excluded: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(excluded), invert=True).take(data)


def _split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
