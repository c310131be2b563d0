"""Compact binary encodings of numeric arrays, used to reduce shuffle size."""

import numpy as np
import pyarrow as pa
import zstandard

from cuadre.llm.batches import sizes_to_offsets, split_buffer, get_text_buffer

PACKED_RUN_TYPE = "struct<low: binary, high: binary>"


def compress(values: np.ndarray) -> bytes:
    """Compress an array with zstd, split into byte planes so small values' zero bytes compress well."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def decompress(data: bytes, dtype: type) -> np.ndarray:
    """Restore an array from the output of `compress`."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return planes.reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()


def pack_runs(
    values: np.ndarray, run_offsets: np.ndarray, low_bytes: int = 0
) -> pa.StructArray:
    """Encode each run of unsigned integers as a `PACKED_RUN_TYPE` value, with no per-run overhead.

    `low` stores the `low_bytes` least significant bytes of each integer unencoded. `high` stores
    the remaining bits as a varint: seven data bits per byte plus a continuation bit.
    """
    values = values.astype("<u8")
    low = values.view(np.uint8).reshape(-1, 8)[:, :low_bytes].tobytes()
    remaining = values >> np.uint64(8 * low_bytes)
    varint_sizes = np.ones(len(values), np.int8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        varint_sizes += remaining >= 1 << shift
    byte_offsets = sizes_to_offsets(varint_sizes)
    high = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        high[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        remaining = remaining[has_more] >> np.uint64(7)
        positions = positions[has_more] + 1
    columns = [
        split_buffer(low, run_offsets * low_bytes),
        split_buffer(high, byte_offsets[run_offsets]),
    ]
    return pa.StructArray.from_arrays(columns, ["low", "high"])


def unpack_runs(
    runs: pa.ChunkedArray, low_bytes: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed runs into a flat array of values and the run offsets."""
    (low, _), (high, byte_offsets) = map(
        get_text_buffer, runs.combine_chunks().flatten()
    )
    high = np.frombuffer(high, np.uint8)
    varint_ends = np.flatnonzero(high < 128)
    varint_sizes = np.diff(varint_ends, prepend=-1)
    values = high[varint_ends].astype("<u8")
    pending = np.flatnonzero(varint_sizes > 1)
    for i in range(1, varint_sizes.max(initial=0)):
        pending = pending[varint_sizes[pending] > i]
        values[pending] = (
            values[pending] << np.uint64(7) | high[varint_ends[pending] - i] & 127
        )
    if low_bytes:
        values <<= np.uint64(8 * low_bytes)
        low = np.frombuffer(low, np.uint8).reshape(-1, low_bytes)
        values.view(np.uint8).reshape(-1, 8)[:, :low_bytes] = low
    return values, np.searchsorted(varint_ends, byte_offsets)
