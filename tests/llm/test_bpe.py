"""Test trie-based BPE encoding and decoding against the tokenizers library."""

import hashlib
import json
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cuadre.llm import pieces
from cuadre.llm.batches import to_list_array
from cuadre.llm.bpe import _Codec, decode_documents, encode_and_decode, encode_documents
from cuadre.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from cuadre.llm.tables import get_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_FRAGMENTS,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def both(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return _Codec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_tokenizers_match(tokenizer_pair, texts):
    codec, reference = tokenizer_pair
    expected_ids = [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert to_list_array(*encoded).to_pylist() == expected_ids
    expected_texts = [
        reference.decode(ids, skip_special_tokens=False) for ids in expected_ids
    ]
    assert codec.decode(*encoded).to_pylist() == expected_texts


@given(st.lists(st.text(), max_size=4))
@settings(max_examples=200, deadline=None, database=None)
def test_matches_reference_on_arbitrary_text(both, texts):
    assert_tokenizers_match(both, texts)


def test_matches_reference_on_mixed_and_repeated_edge_case_fragments(both):
    rng = random.Random(7)
    assert_tokenizers_match(
        both, ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=12)) for _ in range(5000)]
    )
    assert_tokenizers_match(
        both,
        [
            fragment * repeats
            for fragment in EDGE_CASE_FRAGMENTS
            for repeats in range(1, 70)
        ],
    )


def test_matches_reference_on_every_vocabulary_token(both):
    _, reference = both
    words = [
        reference.decode([token_id]).removesuffix("</w>")
        for token_id in range(reference.get_vocab_size())
    ]
    assert_tokenizers_match(
        both,
        [" ".join(words[start : start + 500]) for start in range(0, len(words), 500)],
    )


def test_full_cache_does_not_affect_results(both, monkeypatch):
    monkeypatch.setattr(pieces, "_CACHE_BYTES", 900)
    for seed in range(5):
        assert_tokenizers_match(both, [generate_text(seed, 200)])


def test_round_trip_digests_match_reference(spark, make_corpus, small_sample_dir):
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    rows = EDGE_CASE_ROWS + read_sample_texts(spark, small_sample_dir)
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        digests = [hashlib.sha256(data).hexdigest() for data in (packed, decoded)]
        expected.append((doc_id, len(ids), *digests))
    corpus = make_corpus(documents=with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(bpe_round_trip(spark, corpus), expected)


def test_byte_level_round_trip_is_lossless(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    decoded = decode_documents(encode_documents(docs, path), path).select(
        "doc_id", "decoded"
    )
    assert_same_rows(decoded, [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS])


def test_decoding_skips_null_and_unknown_ids(spark):
    token_ids_df = spark.createDataFrame(
        [(None,), ([0, None, -1, 99_999, 256],)], "token_ids array<int>"
    )
    decoded = decode_documents(token_ids_df, get_tokenizer_path(WORD_TOKENIZER)).select(
        "decoded"
    )
    assert_same_rows(decoded, [("",), ("! !</w>",)])


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_and_decode(
            documents(spark, []), get_tokenizer_path(WORD_TOKENIZER)
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(WORD_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        encode_documents(documents(spark, []), str(tmp_path / "random.json"))
