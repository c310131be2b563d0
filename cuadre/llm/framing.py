"""Length-delimited records with masked CRC-32C checksums, using TFRecord framing.

    length: uint64 | length checksum: uint32 | payload | payload checksum: uint32

All integers are little-endian. Checksums are masked with a rotation and an offset so that data
containing embedded checksums cannot be mistaken for a frame.
"""

import struct
from collections.abc import Sequence

import numpy as np

from cuadre.llm.batches import sizes_to_offsets

_POLYNOMIAL = 0x82F63B78
_MASK_OFFSET = 0xA282EAD8
_ALL_ONES = 0xFFFFFFFF
_LANE_BYTES = 128
_LANES_PER_BATCH = 4096
_HEADER, _HEADER_BYTES = "<QI", 12
_FOOTER, _FOOTER_BYTES = "<I", 4


def _build_lane_tables() -> np.ndarray:
    """Build a lookup table per lane position, mapping each byte to its CRC contribution."""
    base_table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        base_table = (base_table >> 1) ^ ((base_table & 1) * np.uint32(_POLYNOMIAL))
    tables = [base_table]
    while len(tables) < _LANE_BYTES:
        tables.append((tables[-1] >> 8) ^ base_table[tables[-1] & 255])
    return np.stack(tables[::-1])


def _crc_init_prefix() -> bytes:
    """Return the four bytes that take the remainder from zero to the all-ones CRC initial value."""
    remainder = _ALL_ONES
    for _ in range(32):
        remainder = (
            (remainder ^ _POLYNOMIAL) << 1 | 1 if remainder >> 31 else remainder << 1
        )
    return remainder.to_bytes(4, "little")


_TABLES = _build_lane_tables()
_PREAMBLE = _crc_init_prefix()


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    Leading zeros do not change the remainder, so each message is left-padded to a whole number of
    lanes. Lane remainders are vectorized across all messages and then combined per message.
    """
    sizes = np.array([len(message) for message in messages], np.int64) + len(_PREAMBLE)
    padding = -sizes % _LANE_BYTES
    padded = b"".join(
        bytes(n) + _PREAMBLE + message for n, message in zip(padding.tolist(), messages)
    )
    lanes = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES)
    lane_remainders = np.zeros(len(lanes), np.uint32)
    for start in range(0, len(lanes), _LANES_PER_BATCH):
        batch = slice(start, start + _LANES_PER_BATCH)
        for table, column in zip(_TABLES, lanes[batch].T):
            lane_remainders[batch] ^= table.take(column)

    lane_offsets = sizes_to_offsets((sizes + padding) // _LANE_BYTES)
    remainders = lane_remainders[lane_offsets[:-1]]
    active = np.arange(len(messages))
    for step in range(1, np.diff(lane_offsets).max(initial=0)):
        active = active[lane_offsets[active] + step < lane_offsets[active + 1]]
        previous = remainders[active]
        combined = lane_remainders[lane_offsets[active] + step]
        for byte_index in range(4):
            combined ^= _TABLES[byte_index].take((previous >> 8 * byte_index) & 255)
        remainders[active] = combined
    return ~remainders


def encode_frames(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a frame with its length and checksums."""
    length_crcs, payload_crcs = _masked_checksums(payloads)
    return [
        struct.pack(_HEADER, len(payload), length_crc)
        + payload
        + struct.pack(_FOOTER, payload_crc)
        for payload, length_crc, payload_crc in zip(payloads, length_crcs, payload_crcs)
    ]


def decode_frames(data: bytes) -> list[bytes]:
    """Decode consecutive frames into payloads. Raise ValueError on truncated or corrupt data."""
    payloads = []
    length_crcs = []
    payload_crcs = []
    offset = 0
    while offset + _HEADER_BYTES <= len(data):
        length, length_crc = struct.unpack_from(_HEADER, data, offset)
        end = offset + _HEADER_BYTES + length
        if end + _FOOTER_BYTES > len(data):
            break
        payloads.append(data[end - length : end])
        length_crcs.append(length_crc)
        payload_crcs += struct.unpack_from(_FOOTER, data, end)
        offset = end + _FOOTER_BYTES
    if offset != len(data) or (length_crcs, payload_crcs) != _masked_checksums(
        payloads
    ):
        raise ValueError("a record is cut off or fails its checksum")
    return payloads


def _masked_checksums(payloads: Sequence[bytes]) -> tuple[list[int], list[int]]:
    """Return the masked checksums of the payload lengths and of the payloads themselves."""
    crcs = crc32c(
        [*(len(payload).to_bytes(8, "little") for payload in payloads), *payloads]
    )
    masked = (((crcs >> 15) | (crcs << 17)) + np.uint32(_MASK_OFFSET)).tolist()
    return masked[: len(payloads)], masked[len(payloads) :]
