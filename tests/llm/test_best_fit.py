"""Test pieces against the tokenizers library and packing against reference best-fit decreasing."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, when
from tokenizers import Tokenizer

from cuadre.llm.best_fit import (
    assemble_sequences,
    pack_documents,
    place_pieces,
    plan_slots,
)
from cuadre.llm.queries import BYTE_TOKENIZER, END_ID, packed_pieces
from cuadre.llm.tables import get_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)


def reference_best_fit_lengths(lengths, capacity):
    """Return the sorted sequence lengths from best-fit decreasing, packing one piece at a time."""
    packed_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in packed_lengths if used + length <= capacity]
        if candidates:
            packed_lengths.remove(max(candidates))
        packed_lengths.append(max(candidates, default=0) + length)
    return sorted(packed_lengths)


def get_packed_lengths(placements):
    """Return the sorted sequence lengths, asserting that each sequence's pieces are contiguous."""
    packed_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == packed_lengths[sequence_id]
        packed_lengths[sequence_id] += length
    return sorted(packed_lengths.values())


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, ids[start:end]


@given(st.integers(1, 40), st.lists(st.integers(0, 1000), max_size=120))
def test_plan_matches_reference_best_fit(capacity, raw_lengths):
    lengths = [raw_length % capacity + 1 for raw_length in raw_lengths]
    placements = [
        (
            slots.first_sequence + slot_index // slots.per_sequence,
            slots.first_offset + slot_index % slots.per_sequence * slots.length,
            slots.length,
        )
        for slots in plan_slots(Counter(lengths), capacity)
        for slot_index in range(slots.end_rank - slots.first_rank)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert get_packed_lengths(placements) == reference_best_fit_lengths(
        lengths, capacity
    )


def test_plan_size_does_not_grow_with_corpus_size():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**12) for length in range(1, 1024)}
    assert len(plan_slots(histogram, 1024)) < 4 * 1024


def test_packed_pieces_match_reference_tokenizer_and_best_fit(
    spark, make_corpus, sample_dir
):
    boundary_rows = [
        (5000 + size, " a" * (size - 1)) for size in (1023, 1024, 1025, 2048, 2049)
    ]
    rows = [
        *read_sample_texts(spark, sample_dir),
        *EDGE_CASE_ROWS,
        *boundary_rows,
        (6000, "a<|endoftext|>b"),
    ]
    corpus = make_corpus(documents=with_conflicting_columns(documents(spark, rows)))
    actual = packed_pieces(spark, corpus).collect()
    expected = [
        (*metadata, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *metadata, ids in expected_pieces(rows, 1024)
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    packed_lengths = get_packed_lengths(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert packed_lengths == reference_best_fit_lengths(
        [row.length for row in actual], 1024
    )


def test_sequences_contain_each_piece_exactly_once(spark):
    rows = [(n, generate_text(n, n)) for n in range(60)]
    packed_df = pack_documents(
        documents(spark, rows), get_tokenizer_path(BYTE_TOKENIZER), END_ID, 48
    )
    pieces = []
    for sequence in assemble_sequences(packed_df).collect():
        assert sum(sequence.lengths) == len(sequence.token_ids) <= 48
        ids = iter(sequence.token_ids)
        for doc_id, length in zip(sequence.doc_ids, sequence.lengths):
            pieces.append((doc_id, [next(ids) for _ in range(length)]))
    assert_same_rows(
        pieces, [(doc_id, ids) for doc_id, *_, ids in expected_pieces(rows, 48)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_length_is_ranked_across_multiple_tasks(spark):
    length = when(col("id") < 30_000, 3).otherwise(col("id") % 10 + 1).alias("length")
    conflicting_columns = [
        lit("mine").alias(name) for name in ("row", "rank", "offset", "a.b")
    ]
    packed_df = place_pieces(
        spark.range(31_000, numPartitions=3).select(length, *conflicting_columns), 10
    )
    assert packed_df.columns == [
        "length",
        "row",
        "rank",
        "offset",
        "a.b",
        "sequence_id",
    ]
    actual = packed_df.withColumn("task", spark_partition_id()).collect()
    assert (
        max(
            get_packed_lengths(
                (row.sequence_id, row.offset, row.length) for row in actual
            )
        )
        == 10
    )
    assert len(actual) == 31_000
    assert max(Counter(row.task for row in actual).values()) < 20_000


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        place_pieces(spark.createDataFrame([(4,), (length,)], "length int"), 10)


def test_empty_input_returns_no_pieces(spark, make_corpus):
    assert (
        packed_pieces(spark, make_corpus(documents=documents(spark, []))).collect()
        == []
    )
