"""Count and locate text units (code points, words or lines) using cached chunk summaries.

Texts are split by content-defined chunking with a rolling hash, so duplicates and shared passages
produce the same chunks regardless of their offset. Each chunk is scanned once, and its summary is
cached by content. Summaries of adjacent chunks are combined into a text's unit count, and locating
a unit rescans only the chunk in which it starts.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from cuadre.llm.batches import (
    MEGABYTE,
    WHITESPACE,
    sizes_to_offsets,
    build_byte_class_table,
    classify_bytes,
    concat_ranges,
    split_buffer,
    get_text_buffer,
)

_SHORTEST_CHUNK = 32
_USUAL_CHUNK = 256
_LONGEST_CHUNK = 2048
_HASH_BITS = 16
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
# Approximate memory overhead of a Python dict entry, excluding the bytes of its key.
_ENTRY_BYTES = 120


@dataclass(frozen=True)
class TextUnit:
    """A unit of text length. `marked` is a lookup table that assigns bytes to one of two classes.

    A unit starts at the beginning of a text, and at every position where `begins` is true for the
    classes of the previous and current bytes.
    """

    marked: bytes
    begins: Callable[[np.ndarray, np.ndarray], np.ndarray]


CODE_POINTS = TextUnit(
    build_byte_class_table(lambda byte: byte & 0xC0 != 0x80), lambda prev, curr: curr
)
# A word includes its trailing whitespace, and a line includes its trailing newline.
WORDS = TextUnit(
    build_byte_class_table(lambda byte: byte in WHITESPACE),
    lambda prev, curr: prev & ~curr,
)
LINES = TextUnit(
    build_byte_class_table(lambda byte: byte == ord("\n")), lambda prev, curr: prev
)


def find_chunk_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the chunk boundaries for the texts in `data`, including all of `text_offsets`.

    A chunk ends where the gear hash of the last 16 bytes is below a threshold (Xia et al. 2016),
    unless the previous candidate boundary is too close. Long spans without a boundary are split at
    fixed intervals.
    """
    hashes = _GEAR_TABLE[np.frombuffer(data, np.uint8)]
    window = 1
    while window < _HASH_BITS:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    candidates = np.flatnonzero(hashes < (1 << _HASH_BITS) // _USUAL_CHUNK) + 1
    boundaries = np.union1d(
        candidates[np.diff(candidates, prepend=0) >= _SHORTEST_CHUNK], text_offsets
    )
    n_chunks = -(-np.diff(boundaries) // _LONGEST_CHUNK)
    starts = (
        np.repeat(boundaries[:-1], n_chunks)
        + concat_ranges(0, n_chunks) * _LONGEST_CHUNK
    )
    return np.append(starts, len(data))


class ChunkCache:
    """A per-task, two-generation cache of chunk summaries, bounded by `max_bytes`.

    The key is the chunk content, so a summary is reused only for identical bytes. When the newer
    generation exceeds half of the budget, the older one is evicted, except for entries that a cache
    hit has promoted.
    """

    def __init__(self, unit: TextUnit, max_bytes: int = 64 * MEGABYTE) -> None:
        self.unit = unit
        self.bytes_scanned = 0
        self._max_bytes, self._newer_bytes = max_bytes, 0
        self._newer: dict[bytes, int] = {}
        self._older: dict[bytes, int] = {}

    def summarise(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's count of inner unit starts and its first and last byte classes."""
        encoded = chunks.dictionary_encode()
        keys = encoded.dictionary.to_numpy(zero_copy_only=False)
        summaries = np.array([self._newer.get(chunk, -1) for chunk in keys], np.int64)
        newer_misses = np.flatnonzero(summaries < 0)
        summaries[newer_misses] = [
            self._older.get(chunk, -1) for chunk in keys[newer_misses]
        ]
        cache_misses = np.flatnonzero(summaries < 0)
        summaries[cache_misses] = self._scan(encoded.dictionary.take(cache_misses))
        self._remember(keys[newer_misses], summaries[newer_misses])
        summaries = summaries[encoded.indices.to_numpy()]
        return summaries >> 2, summaries & 2 > 0, summaries & 1 > 0

    def _scan(self, chunks: pa.Array) -> np.ndarray:
        byte_classes, is_start, offsets = _find_inner_unit_starts(chunks, self.unit)
        self.bytes_scanned += len(byte_classes)
        inner_counts = np.add.reduceat(is_start, offsets[:-1], dtype=np.int16).astype(
            np.int64
        )
        return (
            inner_counts * 4
            + byte_classes[offsets[:-1]] * 2
            + byte_classes[offsets[1:] - 1]
        )

    def _remember(self, keys: np.ndarray, summaries: np.ndarray) -> None:
        self._newer.update(zip(keys, summaries.tolist()))
        self._newer_bytes += sum(map(len, keys)) + len(keys) * _ENTRY_BYTES
        if 2 * self._newer_bytes > self._max_bytes:
            self._older, self._newer, self._newer_bytes = self._newer, {}, 0


class ChunkedTexts:
    """A batch of chunked texts with per-text unit `counts`. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array, cache: ChunkCache) -> None:
        data, self._bounds = get_text_buffer(texts)
        self._unit, self._cuts = cache.unit, find_chunk_boundaries(data, self._bounds)
        self._chunks = split_buffer(data, self._cuts)
        inner_counts, first_classes, last_classes = cache.summarise(self._chunks)
        first_chunks = np.searchsorted(self._cuts, self._bounds)
        # Whether each chunk's first byte starts a new unit rather than continuing the previous one.
        self._opens = np.ones(len(self._cuts), bool)
        self._opens[1:-1] = self._unit.begins(last_classes[:-1], first_classes[1:])
        self._opens[first_chunks] = True
        self._before_chunk = sizes_to_offsets(inner_counts + self._opens[:-1])
        self._before_text = self._before_chunk[first_chunks]
        self.counts = np.diff(self._before_text)

    def bytes_in(self, n_units: np.ndarray) -> np.ndarray:
        """Return the byte length of each text's first `n_units`, which must not exceed `counts`."""
        sizes = np.diff(self._bounds)
        truncated = np.flatnonzero(n_units < self.counts)
        target_units = self._before_text[truncated] + n_units[truncated]
        chunk_ids = np.searchsorted(self._before_chunk, target_units, side="right") - 1
        _, is_start, offsets = _find_inner_unit_starts(
            self._chunks.take(chunk_ids), self._unit
        )
        is_start[offsets[:-1]] = self._opens[chunk_ids]
        starts = np.flatnonzero(is_start)
        ordinals = (
            np.searchsorted(starts, offsets[:-1])
            + target_units
            - self._before_chunk[chunk_ids]
        )
        sizes[truncated] = (
            starts[ordinals]
            - offsets[:-1]
            + self._cuts[chunk_ids]
            - self._bounds[truncated]
        )
        return sizes


def _find_inner_unit_starts(
    chunks: pa.Array, unit: TextUnit
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return byte classes, a mask of unit starts after each chunk's first byte, and chunk offsets."""
    data, offsets = get_text_buffer(chunks)
    byte_classes = classify_bytes(data, unit.marked).view(bool)
    is_start = np.zeros(len(byte_classes), bool)
    is_start[1:] = unit.begins(byte_classes[:-1], byte_classes[1:])
    is_start[offsets[:-1]] = False
    return byte_classes, is_start, offsets
