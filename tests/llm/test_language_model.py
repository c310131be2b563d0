"""Test the sharded backoff automaton against a recursive reference n-gram model."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cuadre.llm.backoff import Smoothing
from cuadre.llm.language_model import score_with_corpus_model
from cuadre.llm.packing import compress, decompress, pack_runs, unpack_runs
from cuadre.llm.queries import language_model_scores
from cuadre.llm.tables import in_fold
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_texts,
    split_on_whitespace,
    with_conflicting_columns,
)


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


class ReferenceModel:
    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for text in texts:
            self.counts.update(
                ngram[n:] for ngram in self.ngrams(text) for n in range(len(ngram))
            )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.words = len(unigram_counts)

    def ngrams(self, text):
        tokens = (None, *split_on_whitespace(text), None)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.tokens + self.words + 1)
        backoff_prob = self.probability(ngram[1:])
        context_count = self.counts[ngram[:-1]]
        prior_mass = Smoothing.prior_weight * context_count**Smoothing.prior_growth
        return (
            (self.counts[ngram] + prior_mass * backoff_prob)
            / (context_count + prior_mass)
            if context_count
            else backoff_prob
        )


def assert_scores(actual, rows, order):
    model = ReferenceModel(
        [text for doc_id, text in rows if not is_held_out(doc_id)], order
    )
    expected = []
    for doc_id, text in rows:
        ngrams = model.ngrams(text)
        in_vocab_count = sum(model.counts[ngram[-1:]] > 0 for ngram in ngrams)
        base_score = math.fsum(
            math.log10(model.probability(ngram[-1:])) for ngram in ngrams
        )
        score = math.fsum(math.log10(model.probability(ngram)) for ngram in ngrams)
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(ngrams),
                in_vocab_count,
                model.tokens,
                base_score,
                score,
            )
        )
    actual, expected = (
        sorted(side, key=lambda row: str(row[:5])) for side in (actual, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert np.allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-10
    )


def test_sample_scores_match_reference_model(spark, small_sample_dir):
    actual = language_model_scores(spark, small_sample_dir).collect()
    assert_scores(actual, read_sample_texts(spark, small_sample_dir), order=2)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_edge_case_rows_across_blocks_and_shards(spark, order):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n % 25, 5 + n)) for n in range(80)]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "held_out", in_fold(2, 7)
    )
    actual = score_with_corpus_model(
        docs, order, block_bytes=2_000, ngrams_per_shard=9_000
    )
    assert_scores(actual.collect(), rows, order)


@pytest.mark.parametrize("max_fan_out", [3, 6])
def test_fan_out_limit_does_not_change_scores(spark, max_fan_out):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n % 25, 5 + n)) for n in range(80)]
    docs = documents(spark, rows).withColumn("held_out", in_fold(2, 7))
    actual = score_with_corpus_model(docs, 2, Smoothing(), 2_000, 9_000, max_fan_out)
    assert_scores(actual.collect(), rows, 2)


@pytest.mark.parametrize(
    "context", [(None,), (None, "a"), ("a", "b"), ("b", "b"), ("a", "new")]
)
def test_conditional_probabilities_sum_to_one(context):
    model = ReferenceModel(["a b a c", "a b", "", "c c a b"], order=3)
    next_words = ["a", "b", "c", None, "any unknown word"]
    assert sum(
        model.probability((*context, word)) for word in next_words
    ) == pytest.approx(1)


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).filter("held_out")
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base_score


def test_handles_empty_training_set_and_empty_input(spark):
    docs = documents(spark, [(1, "two words")]).withColumn("held_out", lit(True))
    assert score_with_corpus_model(docs).collect() == [(1, True, 3, 0, 0, 0.0, 0.0)]
    assert score_with_corpus_model(docs.limit(0)).collect() == []


@pytest.mark.parametrize("low_bytes", [0, 6])
def test_integer_packing_round_trips(low_bytes):
    values = np.array(
        [2**bits - delta for bits in range(64) for delta in (0, 1)] + [2**64 - 1], "u8"
    )
    bounds = np.array([0, 1, 1, 50, len(values)])
    unpacked = unpack_runs(
        pa.chunked_array([pack_runs(values, bounds, low_bytes)]), low_bytes
    )
    assert [part.tolist() for part in unpacked] == [values.tolist(), bounds.tolist()]
    assert decompress(compress(values), np.uint64).tolist() == values.tolist()
