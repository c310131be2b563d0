"""Split Arrow batches of text into words within a task, without creating a Python object per word.

All functions in this module treat null text as an empty string.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MEGABYTE = 1 << 20
WHITESPACE = b" \t\n\v\f\r"


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return row slices whose sizes sum to about `target_size`. Oversized rows are never split."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    total = int(cumulative_sizes[-1]) if len(cumulative_sizes) else 0
    thresholds = np.linspace(0, total, round(total / target_size) + 1)[1:-1]
    split_points = {
        0,
        *np.searchsorted(cumulative_sizes, thresholds, side="right").tolist(),
        len(cumulative_sizes),
    }
    return (slice(*bounds) for bounds in pairwise(sorted(split_points)))


def slice_texts(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return slices of whole texts totalling about `target_bytes`, to limit a task's memory use."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` in its `text` column."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], target_bytes):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, target_bytes: int = MEGABYTE
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to about `target_bytes` of whole texts at a time."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_texts(texts, target_bytes)]
        )

    return arrow_udf(apply_in_batches, return_type)


def get_text_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets: each text's start, then the final end."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def build_byte_class_table(classify: Callable[[int], int]) -> bytes:
    """Build a lookup table that maps each of the 256 byte values to its class."""
    return bytes(map(classify, range(256)))


def classify_bytes(data: bytes, class_table: bytes) -> np.ndarray:
    """Return the class of each byte in `data`."""
    return np.frombuffer(data.translate(class_table), np.uint8)


def split_buffer(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the segments of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, class_table: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and each text's offsets into that array.

    A word is a maximal run of bytes of the same class. Class 0 is reserved for delimiters.
    """
    data, offsets = get_text_buffer(texts)
    byte_classes = classify_bytes(data, class_table)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != 0
    return split_buffer(data, boundaries).filter(is_word), np.searchsorted(
        boundaries[:-1][is_word], offsets
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(words))


def extend_hash(prefix_hash: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
    """Hash each n-gram by combining the hashes of its (n - 1)-word prefix and its last word."""
    mixed = prefix_hash * np.uint64(0x9E3779B97F4A7C15) + word_hash
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment sizes to offsets: each segment's start, then the final end."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, end)` into one array."""
    offsets = sizes_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and list `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array's flattened values and offsets. Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(sizes)
