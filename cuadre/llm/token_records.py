"""Binary record files of token ids, with an offset index for random access.

An output folder contains:

- `*.records`: one frame (see `framing`) per document. The payload is the doc_id (int64), its null
  flag (1 byte), the token id width (1 byte: 2 or 4) and the token ids;
- `*.offsets`: the index for one records file. For each record, and for the end of the file, it
  stores the byte offset and the number of preceding tokens in the file (two uint64);
- `manifest`: a Parquet table listing the files in order. It is written last and defines which
  files are committed.

All numbers are little-endian.
"""

import codecs
import json
import re
import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64
from tokenizers import Tokenizer

from cuadre.llm.batches import sizes_to_offsets, slice_by_size, rebatch_by_size
from cuadre.llm.framing import encode_frames, decode_frames
from cuadre.llm.pieces import (
    BATCH_BYTES,
    PieceEncoder,
    build_token_ids_array,
    token_ids_type,
    is_lossless_tokenizer,
    cache_per_worker,
)
from cuadre.llm.shared_files import PendingFile, read_file, read_ranges, write_file
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import with_running_total
from cuadre.sources.files import Folder

_HEAD, _HEAD_BYTES = "<q?B", 10
_SINGLE_WORD_PATTERN = " ?[A-Za-zÀ-ÖØ-öø-ÿ]+"
# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)
_MANIFEST_SCHEMA = "records string, offsets string, n_records long, n_tokens long"
_SPAN_SCHEMA = "records string, offset long, length long, n_records long, start long"

_EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = 1 << 28,
) -> None:
    """Tokenize `docs(doc_id, text)`, append `end_id` to each document and write to a new folder.

    Texts are encoded with the `tokenizers` library, without special tokens, truncation or padding.
    Records are sorted by doc_id ascending, nulls first, with ties broken by a hash of the text.
    Duplicate rows are preserved. A null or empty text is encoded as just `end_id`. Other columns
    are ignored, and an empty input produces an empty manifest. Files roll over at `file_bytes`.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.exists("manifest"):
        raise FileExistsError(f"{folder} already holds token records")
    get_encoder = cache_per_worker(
        spark, Path(tokenizer_path).read_text(encoding="utf-8"), build_library_encoder
    )
    folder = target.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _encode_framed_records(batches, get_encoder(), end_id)
        for first_record in records:
            yield _write_file(chain([first_record], records), folder, file_bytes)

    sort_cols = ["doc_id", "text_hash"]
    files = stage(
        docs.select(
            col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .withColumn("place", monotonically_increasing_id())
    )
    manifest = with_running_total(files, [], ["place"], col("n_tokens"), "start")
    manifest = manifest.withColumn("start", col("start") - col("n_tokens"))
    manifest.write.parquet(f"{folder}/manifest")


def read_token_records(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read all records as `(doc_id, start, token_ids)`, where `start` is the global token offset.

    Every checksum is verified, and corrupt data fails the job. With `packed`, the ids are returned
    as a single binary value of little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, folder).path

    def read_partition(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _read_spans(_list_spans(files, folder, BATCH_BYTES), folder, packed)

    return _read_partitioned_manifest(spark, folder).mapInArrow(
        read_partition, _records_schema(packed)
    )


def read_shuffled(
    spark: SparkSession, folder: str, seed: int, packed: bool = False
) -> DataFrame:
    """Return the rows of `read_token_records` in a random order determined by files and `seed`.

    Only the index is shuffled; each record is then fetched with a range read.
    """
    folder = Folder(spark, folder).path
    return (
        _read_partitioned_manifest(spark, folder)
        .mapInArrow(partial(_list_spans, folder=folder, span_bytes=None), _SPAN_SCHEMA)
        .orderBy(xxhash64(lit(seed), "start"), "start")
        .mapInArrow(
            partial(_read_spans, folder=folder, packed=packed), _records_schema(packed)
        )
    )


def build_library_encoder(definition: str) -> _EncodeFn:
    """Build a `tokenizers` encoder with a fast path that sends single words to the BPE model."""
    config = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    is_word = re.compile(_SINGLE_WORD_PATTERN).fullmatch
    bpe_tokenize = tokenizer.model.tokenize
    added_tokens = (token["content"] for token in config["added_tokens"])
    use_fast_path = is_lossless_tokenizer(config) and not any(
        map(is_word, added_tokens)
    )

    def encode_piece(piece: str) -> list[int]:
        if use_fast_path and is_word(piece):
            symbols, _ = codecs.charmap_decode(piece.encode(), "strict", _BYTE_SYMBOLS)
            return [token.id for token in bpe_tokenize(symbols)]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return partial(PieceEncoder(config).encode, encode_new=partial(map, encode_piece))


def _encode_framed_records(
    batches: Iterator[pa.RecordBatch], encode: _EncodeFn, end_id: int
) -> Iterator[tuple[bytes, int]]:
    """Yield each document's framed record and its token count."""
    for batch in rebatch_by_size(batches, BATCH_BYTES):
        ids, offsets = encode(batch["text"])
        sequences = (ids[start:end] for start, end in pairwise(offsets.tolist()))
        payloads = list(
            map(
                partial(_serialize_payload, end_id=end_id),
                batch["doc_id"].to_pylist(),
                sequences,
            )
        )
        yield from zip(encode_frames(payloads), (np.diff(offsets) + 1).tolist())


def _serialize_payload(doc_id: int | None, ids: np.ndarray, end_id: int) -> bytes:
    width = 2 if ids.max(initial=end_id) < 1 << 16 else 4
    header = struct.pack(_HEAD, doc_id or 0, doc_id is None, width)
    return (
        header + ids.astype(f"<u{width}").tobytes() + end_id.to_bytes(width, "little")
    )


def _write_file(
    records: Iterator[tuple[bytes, int]], folder: str, file_bytes: int
) -> pa.RecordBatch:
    """Write records until the file reaches `file_bytes`, write its index, return a manifest row."""
    file = PendingFile(folder, ".records")
    record_sizes = []
    token_counts = []
    for record, n_tokens in records:
        file.append(record)
        record_sizes.append(len(record))
        token_counts.append(n_tokens)
        if file.size >= file_bytes:
            break
    index = np.column_stack(
        [sizes_to_offsets(record_sizes), sizes_to_offsets(token_counts)]
    ).astype("<u8")
    manifest_row = {
        "records": file.publish(),
        "offsets": write_file(folder, ".offsets", index.tobytes()),
        "n_records": len(token_counts),
        "n_tokens": sum(token_counts),
    }
    return pa.RecordBatch.from_pylist([manifest_row])


def _read_partitioned_manifest(spark: SparkSession, folder: str) -> DataFrame:
    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartitionByRange(manifest.count() or 1, "start")


def _records_schema(packed: bool) -> str:
    return f"doc_id long, start long, token_ids {token_ids_type(packed)}"


def _list_spans(
    files: Iterator[pa.RecordBatch], folder: str, span_bytes: int | None
) -> Iterator[pa.RecordBatch]:
    """Split the files into record-aligned byte ranges, one per record if `span_bytes` is unset."""
    for file in chain.from_iterable(batch.to_pylist() for batch in files):
        index = np.frombuffer(read_file(folder, file["offsets"]), "<i8")
        index = index.reshape(file["n_records"] + 1, 2)
        split_points = np.arange(len(index))
        if span_bytes:
            split_points = [
                0,
                *(
                    chunk.stop
                    for chunk in slice_by_size(np.diff(index[:, 0]), span_bytes)
                ),
            ]
        byte_offsets, token_offsets = index[split_points].T
        spans = {
            "records": pa.repeat(file["records"], len(split_points) - 1),
            "offset": byte_offsets[:-1],
            "length": np.diff(byte_offsets),
            "n_records": np.diff(split_points),
            "start": file["start"] + token_offsets[:-1],
        }
        yield pa.record_batch(spans)


def _read_spans(
    spans: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for batch in spans:
        for chunk in slice_by_size(batch["length"].to_numpy(), BATCH_BYTES):
            yield _parse_spans(batch[chunk].to_pydict(), folder, packed)


def _parse_spans(spans: dict[str, list], folder: str, packed: bool) -> pa.RecordBatch:
    ranges = zip(spans["records"], spans["offset"], spans["length"])
    doc_ids, sequences = [], []
    for payload in decode_frames(b"".join(read_ranges(folder, ranges))):
        doc_id, is_null, width = struct.unpack_from(_HEAD, payload)
        doc_ids.append(None if is_null else doc_id)
        sequences.append(np.frombuffer(payload, f"<u{width}", offset=_HEAD_BYTES))
    token_offsets = sizes_to_offsets([len(ids) for ids in sequences])
    offset_deltas = (
        spans["start"] - token_offsets[sizes_to_offsets(spans["n_records"])[:-1]]
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": token_offsets[:-1] + np.repeat(offset_deltas, spans["n_records"]),
            "token_ids": build_token_ids_array(
                np.concatenate(sequences), token_offsets, packed
            ),
        }
    )
