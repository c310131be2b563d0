"""Encode documents as BPE token ids and decode them back to text.

The vocabulary comes from a byte-level BPE file in the `tokenizers` format, and results match that
library's. Encoding uses the library only for normalization and pre-tokenization; `bpe_trie` applies
the merges to the distinct words each worker sees. No text is shuffled. The tokenizer file is read
on the driver and broadcast, so executors do not need a local copy.
"""

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, col, lit
from tokenizers import Tokenizer

from cuadre.llm.batches import MEGABYTE, to_list_array, from_list_array, rebatch_by_size
from cuadre.llm.bpe_trie import TrieEncoder
from cuadre.llm.pieces import (
    PieceEncoder,
    build_token_ids_array,
    token_ids_type,
    cache_per_worker,
    get_tokenizer_steps,
)

_BATCH_BYTES = MEGABYTE
_PIECES_PER_TRIE = 15_000
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    output_col: str = "token_ids",
    decoded: str | None = None,
) -> DataFrame:
    """Add or replace `output_col` with the token ids of the full `text`.

    Null or empty text yields no ids. Special tokens are not added, but any that appear literally in
    the text map to their ids. Other columns, duplicate rows and empty input pass through unchanged.

    `decoded` optionally names a column for the text that `decode_documents` would return. It is
    computed in the same pass, so a task does not need a second worker with its own vocabulary.
    """
    get_codec = _make_codec_loader(docs, tokenizer_path)
    with_placeholders = docs.withColumn(output_col, lit(None).cast("array<int>"))
    if decoded is not None:
        with_placeholders = with_placeholders.withColumn(
            decoded, lit(None).cast("string")
        )
    columns = with_placeholders.columns
    # Spark resolves a Python function's inputs by name and would parse a dot as nested field access.
    aliases = [
        "text" if column == "text" else f"_{i}" for i, column in enumerate(columns)
    ]

    def replace_column(
        batch: pa.RecordBatch, column: str, values: pa.Array
    ) -> pa.RecordBatch:
        index = columns.index(column)
        return batch.set_column(index, aliases[index], values)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            ids, offsets = get_codec().encode(batch["text"])
            if decoded is not None:
                batch = replace_column(batch, decoded, get_codec().decode(ids, offsets))
            yield replace_column(batch, output_col, to_list_array(ids, offsets))

    aliased = with_placeholders.toDF(*aliases)
    return aliased.mapInArrow(encode, aliased.schema).toDF(*columns)


def decode_documents(
    encoded_docs: DataFrame,
    tokenizer_path: str,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add or replace `output_col` with the text decoded from `ids_col`, including special tokens.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string. If the
    tokenizer defines no decoder, the raw tokens are joined with spaces.
    """
    get_codec = _make_codec_loader(encoded_docs, tokenizer_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        return get_codec().decode(*from_list_array(id_lists))

    return encoded_docs.withColumn(
        output_col, arrow_udf(decode, "string")(array_compact(ids_col))
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, packed: bool = False
) -> DataFrame:
    """Return `(doc_id, token_ids, decoded)` for every row in one pass, showing what a model will see.

    Edge cases are handled as in `encode_documents` and `decode_documents`. With `packed`, the ids
    are a single binary value of little-endian unsigned 32-bit integers.
    """
    get_codec = _make_codec_loader(docs, tokenizer_path)

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            ids, offsets = get_codec().encode(batch["text"])
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    build_token_ids_array(ids, offsets, packed),
                    get_codec().decode(ids, offsets),
                ],
                ["doc_id", "token_ids", "decoded"],
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        round_trip, f"doc_id long, token_ids {token_ids_type(packed)}, decoded string"
    )


def _make_codec_loader(df: DataFrame, tokenizer_path: str) -> Callable[[], "_Codec"]:
    """Check that the tokenizer file is supported and return a function that loads its codec in tasks."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer_types = [
        step["type"] for step in get_tokenizer_steps(config, "pre_tokenizer")
    ]
    if model["type"] != "BPE" or "ByteLevel" not in pre_tokenizer_types:
        raise ValueError(f"{tokenizer_path} is not a byte-level BPE tokenizer")
    unsupported = [key for key in _UNSUPPORTED_MODEL_OPTIONS if model.get(key)]
    unsupported += [
        key
        for key in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[key] for token in added_tokens)
    ]
    if unsupported:
        raise ValueError(
            f"{tokenizer_path} uses options that are not supported: {unsupported}"
        )
    return cache_per_worker(df.sparkSession, definition, _Codec)


class _Codec:
    """Per-worker BPE encoder and decoder."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": empty_model, "added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self._merges = TrieEncoder(config["model"])
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        vocabulary = config["model"]["vocab"] | self._special
        id_to_token = {token_id: token for token, token_id in vocabulary.items()}
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._known_ids = np.array(list(id_to_token))
        self._pieces = PieceEncoder(config)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._pieces.encode(texts, self._encode_pieces)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        unknown_positions = np.flatnonzero(np.isin(ids, self._known_ids, invert=True))
        tokens = self._names.take(np.delete(ids, unknown_positions))
        token_lists = to_list_array(
            tokens, offsets - np.searchsorted(unknown_positions, offsets)
        )
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self._decoder.decode(row.as_py()) for row in token_lists], pa.string()
        )

    def _encode_pieces(self, pieces: list[str]) -> Iterator[list[int]]:
        special_encodings = {
            token_id: [token_id] for token_id in self._special.values()
        }
        for start in range(0, len(pieces), _PIECES_PER_TRIE):
            split_pieces = list(
                map(self._split, pieces[start : start + _PIECES_PER_TRIE])
            )
            words = {
                part
                for part in chain.from_iterable(split_pieces)
                if isinstance(part, str)
            }
            encodings = self._merges.encode(words) | special_encodings
            yield from (
                [token_id for part in parts for token_id in encodings[part]]
                for parts in split_pieces
            )

    def _split(self, piece: str) -> list[str | int]:
        """Pre-tokenize a piece into byte-level words, interleaved with special token ids."""
        parts: list[str | int] = []
        for text in self._around_special(piece):
            if text in self._special:
                parts.append(self._special[text])
            else:
                text = (
                    text
                    if self._normalizer is None
                    else self._normalizer.normalize_str(text)
                )
                parts += [word for word, _ in self._splitter.pre_tokenize_str(text)]
        return parts
