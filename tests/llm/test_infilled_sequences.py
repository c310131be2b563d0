"""Test fill-in-the-middle encoding and sequence packing against encoding each part separately."""

import hashlib

import pytest
from tokenizers import Tokenizer

from cuadre.llm.best_fit import assemble_sequences, split_documents, pack_encoded
from cuadre.llm.infilling import InfillingConfig, encode_infilled
from cuadre.llm.queries import BYTE_TOKENIZER
from cuadre.llm.tables import get_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

MARKER_IDS = {"prefix": 70_000, "middle": 70_001, "suffix": 0}
MARKERS = InfillingConfig(prefix="<|pre|>", middle="[mid]", suffix="(suf+)")
ROWS = [
    *EDGE_CASE_ROWS,
    (900, "quotes [mid]"),
    *((n, generate_text(n, n % 40)) for n in range(1000, 1200)),
]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_infill(doc_id, text, encode):
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or hash_values[2] % 100 >= 90
        or any(m in text for m in MARKERS.markers.values())
    ):
        return doc_id, "plain", encode(text)
    low, high = sorted(value % (len(text) + 1) for value in hash_values[:2])
    prefix, middle, suffix = (
        [marker, *encode(part)]
        for marker, part in zip(
            MARKER_IDS.values(), [text[:low], text[low:high], text[high:]]
        )
    )
    if hash_values[3] % 100 < 20:
        return doc_id, "spm", suffix + prefix + middle
    return doc_id, "psm", prefix + suffix + middle


def test_encodes_each_part_separately_after_its_marker_id(spark, path, encode):
    docs = with_conflicting_columns(documents(spark, ROWS))
    expected = [reference_infill(*row, encode) for row in ROWS]
    assert {form for _, form, _ in expected} == {"plain", "psm", "spm"}
    assert_same_rows(encode_infilled(docs, path, MARKER_IDS, MARKERS), expected)


def test_rejects_missing_duplicate_or_negative_marker_ids(spark, path):
    for invalid_ids in (
        {"prefix": 1},
        MARKER_IDS | {"middle": 0},
        MARKER_IDS | {"middle": -1},
    ):
        with pytest.raises(ValueError, match="an id of its own"):
            encode_infilled(documents(spark, []), path, invalid_ids)


@pytest.mark.parametrize("capacity", [7, 64])
def test_encoded_documents_are_split_like_raw_text_and_packed(
    spark, path, encode, capacity
):
    rows = [(doc_id, None if text is None else encode(text)) for doc_id, text in ROWS]
    encoded = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    packed = pack_encoded(
        encoded.selectExpr("*", "'x' AS length", "'y' AS piece"), 2, capacity
    )
    pieces = split_documents(documents(spark, ROWS), path, 2, capacity)
    assert packed.select(pieces.columns).dtypes == pieces.dtypes
    assert_same_rows(packed.select(pieces.columns), pieces)
    sizes = [len(row.token_ids) for row in assemble_sequences(packed).collect()]
    assert max(sizes) == capacity and sum(sizes) == sum(
        len(ids or []) + 1 for _, ids in rows
    )


def test_empty_input_returns_no_sequences(spark, path):
    encoded = encode_infilled(documents(spark, []), path, MARKER_IDS)
    assert assemble_sequences(pack_encoded(encoded, 2, 16)).collect() == []
