"""Tests for token record files: framing, exact round trips, shuffled reads and corruption."""

import random
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from cuadre.llm.batches import to_list_array
from cuadre.llm.framing import crc32c, encode_frames, decode_frames
from cuadre.llm.queries import BYTE_TOKENIZER, stored_token_records
from cuadre.llm.tables import get_tokenizer_path
from cuadre.llm.token_records import (
    build_library_encoder,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_FRAGMENTS,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)


def bitwise_crc32c(message):
    remainder = 0xFFFFFFFF
    for byte in message:
        remainder ^= byte
        for _ in range(8):
            remainder = remainder >> 1 ^ 0x82F63B78 * (remainder & 1)
    return remainder ^ 0xFFFFFFFF


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_crc32c_matches_bitwise_reference():
    messages = [random.Random(size).randbytes(size) for size in [*range(270), 5000]]
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))


def test_frames_use_masked_checksums_and_detect_corruption():
    def masked_crc(data):
        crc = bitwise_crc32c(data)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    length = struct.pack("<Q", 3)
    assert encode_frames([b"abc"]) == [
        length + masked_crc(length) + b"abc" + masked_crc(b"abc")
    ]
    data = b"".join(encode_frames([b"abc", b""]))
    assert decode_frames(data) == [b"abc", b""]
    bit_flipped = [
        data[:n] + bytes([data[n] ^ 1]) + data[n + 1 :] for n in range(len(data))
    ]
    for corrupted in [*bit_flipped, data[:-1]]:
        with pytest.raises(ValueError, match="checksum"):
            decode_frames(corrupted)


def test_piecewise_encoding_matches_full_text_encoding(encode):
    rng = random.Random(2)
    fragments = [*EDGE_CASE_FRAGMENTS, *map(chr, range(0xB0, 0x110))]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    encoder = build_library_encoder(
        Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    assert to_list_array(*encoder(pa.array(texts))).to_pylist() == list(
        map(encode, texts)
    )


def test_round_trip_returns_all_rows_in_doc_id_order(
    spark, make_corpus, small_sample_dir, encode
):
    rows = (
        EDGE_CASE_ROWS
        + read_sample_texts(spark, small_sample_dir)[::-1]
        + [(500, "a<|endoftext|> b")]
    )
    corpus = make_corpus(documents=with_conflicting_columns(documents(spark, rows)))
    actual = sorted(
        stored_token_records(spark, corpus).collect(), key=lambda row: row.start
    )
    expected = []
    for doc_id, text in rows:
        ids = [*encode(text), 2]
        expected.append(
            (doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual], expected
    )
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *sorted_doc_ids]
    assert [row.start for row in actual] == [
        0,
        *(row.start + row.n_tokens for row in actual[:-1]),
    ]


def test_shuffled_reads_across_many_files_with_large_token_ids(spark, out_dir, encode):
    rows = [(n, generate_text(n, 40)) for n in range(150)]
    path = get_tokenizer_path(BYTE_TOKENIZER)
    write_token_records(
        documents(spark, rows), out_dir, path, end_id=70_000, file_bytes=2_000
    )
    assert len(list(Path(out_dir).glob("*.records"))) > 20
    ordered = read_token_records(spark, out_dir).collect()
    assert [(row.doc_id, row.token_ids) for row in ordered] == [
        (doc_id, [*encode(text), 70_000]) for doc_id, text in rows
    ]
    shuffled, same_seed, other_seed = (
        read_shuffled(spark, out_dir, seed).collect() for seed in (1, 1, 2)
    )
    assert shuffled == same_seed and shuffled not in (other_seed, ordered)
    assert sorted(shuffled) == sorted(other_seed) == ordered


def test_read_ignores_orphan_files_and_fails_on_corruption(spark, out_dir):
    write_token_records(
        documents(spark, [(1, "a b")]), out_dir, get_tokenizer_path(BYTE_TOKENIZER), 2
    )
    (file,) = Path(out_dir).glob("*.records")
    # Simulate an orphan file left by a lost task, then corrupt the original file.
    file.with_name("stray.records").write_bytes(file.read_bytes())
    assert read_token_records(spark, out_dir).count() == 1
    file.write_bytes(file.read_bytes()[:-6] + b"\xff" * 6)
    with pytest.raises(PythonException, match="checksum"):
        read_token_records(spark, out_dir).collect()


def test_empty_output_is_readable_and_not_overwritten(spark, out_dir):
    write_args = documents(spark, []), out_dir, get_tokenizer_path(BYTE_TOKENIZER), 2
    write_token_records(*write_args)
    assert read_token_records(spark, out_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_records(*write_args)
