"""Tokenize a stream of texts, caching token ids so each distinct piece is encoded only once.

A piece is a substring that tokenizes independently of its context. For common tokenizers, this is
a word with its leading whitespace, or the punctuation that follows a word.
"""

from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from string import punctuation
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from cuadre.llm.batches import (
    MEGABYTE,
    WHITESPACE,
    to_list_array,
    build_byte_class_table,
    classify_bytes,
    split_buffer,
    get_text_buffer,
)

BATCH_BYTES = 4 * MEGABYTE

_CACHE_BYTES = 48 * MEGABYTE

# Word pattern for tokenizers that drop whitespace: contractions, letters, single digits, symbols.
_WORD_PATTERN_WITHOUT_SPACE = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
_UTF8_WHITESPACE = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
# Two-byte UTF-8 characters with these lead bytes are never whitespace.
_NON_SPACE_LEAD_BYTES = range(0xC3, 0xE0)

EncodePieces = Callable[[list[str]], Iterable[list[int]]]
_Encoder = TypeVar("_Encoder")


def cache_per_worker(
    spark: SparkSession, definition: str, build: Callable[[str], _Encoder]
) -> Callable[[], _Encoder]:
    """Return a getter that lazily calls `build(definition)` once per Python worker.

    The definition, a fixed-size tokenizer file, is broadcast. Workers retain a broadcast value
    while their tasks use it, so storing the encoder in that value preserves its cache across tasks.
    """
    state_bc = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> _Encoder:
        if "encoder" not in state_bc.value:
            state_bc.value["encoder"] = build(state_bc.value["definition"])
        return state_bc.value["encoder"]

    return get_encoder


class PieceEncoder:
    """Encodes texts using a cache of token ids per piece.

    `config` is the parsed content of a `tokenizers` file. The cache is bounded: when it is full,
    the newer half is evicted, since that half holds the rarer pieces.
    """

    def __init__(self, config: dict) -> None:
        self._cut_rules = _cut_rules(config)
        self._pieces = _ByteStringArray()
        self._ids = _ByteStringArray()

    def encode(
        self, texts: pa.Array, encode_new: EncodePieces
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them.

        `encode_new` receives only the pieces that are not in the cache.
        """
        data, text_offsets = get_text_buffer(texts)
        prev2_flags, prev_flags, next_flags = (
            classify_bytes(data, table) for table in self._cut_rules
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = (prev2_flags[:-2] | prev_flags[1:-1]) & next_flags[2:]
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = split_buffer(data, piece_offsets).dictionary_encode()
        id_bytes, id_offsets = get_text_buffer(
            self._look_up(pieces.dictionary, encode_new).take(pieces.indices)
        )
        while self._pieces.size + self._ids.size > _CACHE_BYTES:
            self._pieces.halve()
            self._ids.halve()
        return (
            np.frombuffer(id_bytes, np.int32),
            id_offsets[np.searchsorted(piece_offsets, text_offsets)] // 4,
        )

    def _look_up(self, distinct_pieces: pa.Array, encode_new: EncodePieces) -> pa.Array:
        """Return each piece's token ids as bytes. Hashes the small batch and scans the large cache."""
        batch_idx = (
            pc.index_in(self._pieces.view(), distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(distinct_pieces), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(batch_idx) + np.arange(len(cache_misses))
        new_pieces = distinct_pieces.take(cache_misses).to_numpy(zero_copy_only=False)
        encoded = encode_new([piece.decode(errors="replace") for piece in new_pieces])
        self._ids.extend([array("i", token_ids).tobytes() for token_ids in encoded])
        self._pieces.extend(new_pieces)
        return self._ids.view().take(cache_idx)


class _ByteStringArray:
    """A compact, growable array of byte strings. All views must be released before modifying it."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._bounds = array("i", [0])

    @property
    def size(self) -> int:
        return len(self._data)

    def view(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self._bounds) - 1, buffers)

    def extend(self, items: Sequence[bytes]) -> None:
        self._bounds.extend(accumulate(map(len, items), initial=self._bounds.pop()))
        self._data += b"".join(items)

    def halve(self) -> None:
        del self._bounds[(len(self._bounds) + 1) // 2 :]
        del self._data[self._bounds[-1] :]


def token_ids_type(packed: bool) -> str:
    """Return the Spark type of the column produced by `build_token_ids_array`."""
    return "binary" if packed else "array<int>"


def build_token_ids_array(
    token_ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    """Return each text's token ids as a list or, if `packed`, as little-endian uint32 bytes."""
    if packed:
        return split_buffer(token_ids.astype("<u4"), 4 * offsets)
    return to_list_array(token_ids.astype(np.int32), offsets)


def get_tokenizer_steps(config: dict, component: str) -> list[dict]:
    """Return the steps of a tokenizer's "normalizer" or "pre_tokenizer", in order."""
    step = config.get(component)
    if step is None:
        return []
    return step.get("normalizers") or step.get("pretokenizers") or [step]


def is_lossless_tokenizer(config: dict) -> bool:
    """Check whether the tokenizer only splits text into words, preserving their leading spaces."""
    match get_tokenizer_steps(config, "normalizer"), get_tokenizer_steps(
        config, "pre_tokenizer"
    ):
        case [], [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return True
    return False


def _cut_rules(config: dict) -> tuple[bytes, bytes, bytes]:
    """Build bitmask lookup tables for the two bytes before a position and the byte after it.

    A split is allowed where the next byte shares a bit with either preceding byte. This happens
    before whitespace if the previous character is definitely not whitespace, and between a letter
    or digit and a punctuation mark that does not occur in any special token.
    """
    if not _can_split_at_word_boundaries(config):
        return bytes(256), bytes(256), bytes(256)
    space_end_bytes = {space[-1] for space in _UTF8_WHITESPACE}
    safe_punctuation = set(punctuation).difference(
        *(token["content"] for token in config["added_tokens"])
    )
    return (
        build_byte_class_table(lambda byte: byte in _NON_SPACE_LEAD_BYTES),
        build_byte_class_table(
            lambda byte: (byte not in space_end_bytes) | bytes([byte]).isalnum() << 1
        ),
        build_byte_class_table(
            lambda byte: (byte in WHITESPACE) | (chr(byte) in safe_punctuation) << 1
        ),
    )


def _can_split_at_word_boundaries(config: dict) -> bool:
    """Check whether splitting at word boundaries is known to preserve the tokenizer's output."""
    for token in config["added_tokens"]:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if is_context_sensitive or any(map(str.isspace, token["content"])):
            return False
    normalizers = get_tokenizer_steps(config, "normalizer")
    match get_tokenizer_steps(config, "pre_tokenizer"):
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": word_pattern},
            },
            {"type": "ByteLevel"},
        ]:
            collapse_whitespace = {
                "type": "Replace",
                "pattern": {"Regex": r"\s+"},
                "content": " ",
            }
            return word_pattern == _WORD_PATTERN_WITHOUT_SPACE and all(
                step == collapse_whitespace or step["type"] in ("NFC", "Lowercase")
                for step in normalizers
            )
    return is_lossless_tokenizer(config)
