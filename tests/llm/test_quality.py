"""Test the quality classifier: FTRL correctness, held-out accuracy, data leakage and edge cases."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit, when, xxhash64

from cuadre.llm.quality import (
    TrainingConfig,
    filter_by_quality,
    train_classifier,
    with_quality_score,
)
from cuadre.llm.queries import quality_scores
from cuadre.llm.tables import in_fold, read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
FAST_TRAINING = TrainingConfig(passes=2, hash_bits=14)


def mix_hash(prefix, word):
    mixed = (prefix * 0x9E3779B97F4A7C15 + word) % 2**64
    mixed = (mixed ^ mixed >> 32) * 0xD6E8FEB86659FD93 % 2**64
    return mixed ^ mixed >> 32


def reference_features(text, num_features):
    """Return hashed unigram and bigram features of words and word shapes, keyed by bucket."""

    def char_class(byte):
        class_matches = [
            byte >= b"\x80" or byte.islower(),
            byte.isupper(),
            byte.isdigit(),
            True,
        ]
        return class_matches.index(True)

    words = re.findall(
        rb"[A-Za-z0-9\x80-\xff]+|[^\sA-Za-z0-9\x80-\xff]+", (text or "").encode()
    )
    shapes = [
        1 + 4 * char_class(word[:1]) + char_class(word[-1:]) + 16 * (word == prev_word)
        for prev_word, word in zip([None, *words], words)
    ]
    counts = Counter()
    for hashes in (
        list(map(xxhash.xxh3_64_intdigest, words)),
        list(map(mix_hash, shapes, shapes)),
    ):
        ngrams = [*hashes, *(mix_hash(*pair) for pair in pairwise(hashes))]
        counts.update(max(ngram % num_features, 1) for ngram in ngrams)
    total = counts.total() + 1
    return {0: 1.0} | {
        bucket: math.sqrt(count / total) for bucket, count in counts.items()
    }


def test_weights_and_scores_match_reference_ftrl(spark, small_sample_dir):
    config = TrainingConfig(hash_bits=12, shards=1, passes=2)
    num_features = 1 << 12
    docs, labels = (
        read_table(spark, small_sample_dir, name) for name in ("documents", "labels")
    )
    grad_sums = [0.0] * num_features
    squared_grad_sums = [0.0] * num_features

    def weight(bucket):
        thresholded = math.copysign(
            max(abs(grad_sums[bucket]) - config.l1, 0), grad_sums[bucket]
        )
        return -thresholded / (
            (config.beta + math.sqrt(squared_grad_sums[bucket])) / config.alpha
            + config.l2
        )

    def predict(features):
        return 1 / (
            1
            + math.exp(
                -sum(weight(bucket) * value for bucket, value in features.items())
            )
        )

    examples = docs.join(labels, "doc_id").orderBy(xxhash64("doc_id", "text")).collect()
    for row in examples * config.passes:
        features = reference_features(row.text, num_features)
        error = predict(features) - row.quality
        for bucket, value in features.items():
            gradient = error * value
            step = math.sqrt(squared_grad_sums[bucket] + gradient**2) - math.sqrt(
                squared_grad_sums[bucket]
            )
            grad_sums[bucket] += gradient - weight(bucket) * step / config.alpha
            squared_grad_sums[bucket] += gradient**2

    model = train_classifier(docs, labels, config)
    assert model.weights.tolist() == pytest.approx(
        list(map(weight, range(num_features))), abs=1e-4
    )
    scores = dict(with_quality_score(docs, model).select("doc_id", "score").collect())
    texts = read_sample_texts(spark, small_sample_dir)
    expected = {
        doc_id: predict(reference_features(text, num_features))
        for doc_id, text in texts
    }
    assert scores == pytest.approx(expected, abs=1e-4)


@pytest.fixture(scope="module")
def sample_scores(spark, sample_dir):
    return quality_scores(spark, sample_dir).collect()


def test_held_out_accuracy(spark, sample_dir, sample_scores):
    labels = {
        row.doc_id: row.quality
        for row in read_table(spark, sample_dir, "labels").collect()
    }
    eval_rows = [row for row in sample_scores if row.held_out and row.doc_id in labels]
    for label in (0, 1):
        is_correct = [
            row.predicted == label for row in eval_rows if labels[row.doc_id] == label
        ]
        assert len(is_correct) > 10 and np.mean(is_correct) >= 0.9
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in sample_scores
    )


def test_scores_depend_only_on_text_and_training_labels(
    spark, sample_dir, sample_scores, make_corpus
):
    docs = read_table(spark, sample_dir, "documents").repartition(5)
    flipped = when(in_fold(1, 3), 1 - col("quality")).otherwise(col("quality"))
    corpus = make_corpus(
        documents=docs.withColumns({"lang": lit("xx"), "source": lit("elsewhere")}),
        labels=read_table(spark, sample_dir, "labels").withColumn("quality", flipped),
    )
    assert_same_rows(quality_scores(spark, corpus), sample_scores)


def test_single_update_matches_hand_computed_weights(spark):
    config = TrainingConfig(passes=1, hash_bits=4, alpha=2.0, beta=1.0, l1=0.1, l2=0.25)
    labels = spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    model = train_classifier(documents(spark, [(1, ""), (1, "")]), labels, config)
    assert model.weights.tolist() == pytest.approx(
        [(0.5 - 0.1) / (1.5 / 2 + 0.25)] + [0] * 15
    )


def test_scores_edge_case_rows_and_filter_preserves_columns(spark):
    # The low-quality rows are synthetic, generated by corrupting clean text.
    clean_rows = [(n, generate_text(n, 60)) for n in range(30)]
    noisy_rows = [
        (100 + n, generate_text(100 + n, 60).replace(" ", "### ")) for n in range(30)
    ]
    labels = [(n, int(n < 100)) for n, _ in clean_rows[:20] + noisy_rows[:20]]
    labels += [(None, 1), (21, None), (5000, 0), (900, 1), (906, 0), (906, 1)]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + noisy_rows + EDGE_CASE_ROWS)
    )
    model = train_classifier(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), FAST_TRAINING
    )

    scored = with_quality_score(docs, model).select("doc_id", "score").collect()
    assert len(scored) == docs.count() and all(0 <= score <= 1 for _, score in scored)
    assert dict(scored)[900] == dict(scored)[901] == dict(scored)[902]
    filtered_df = filter_by_quality(docs, model).filter("doc_id between 0 and 899")
    assert_same_rows(filtered_df, docs.filter("doc_id between 0 and 99"))


def test_empty_training_set_gives_neutral_scores(spark):
    model = train_classifier(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA), FAST_TRAINING
    )
    assert (
        with_quality_score(documents(spark, [(1, "some words")]), model).first().score
        == 0.5
    )
    assert with_quality_score(documents(spark, []), model).collect() == []
