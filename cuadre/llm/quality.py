"""Document quality classifier: logistic regression on hashed word n-grams with FTRL-Proximal.

The update rule follows McMahan et al. (2013). Shards of the training set are trained in parallel,
and their optimizer states are averaged after every epoch. The model has a fixed size, so scoring a
corpus takes a single scan and no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, struct, xxhash64

from cuadre.llm.batches import (
    MEGABYTE,
    WHITESPACE,
    to_list_array,
    build_byte_class_table,
    classify_bytes,
    extend_hash,
    from_list_array,
    hash_words,
    rebatch_by_size,
    split_words,
    get_text_buffer,
    make_text_udf,
)
from cuadre.llm.packing import compress, decompress
from cuadre.operators.lineage import stage

THRESHOLD = 0.5

_LOWER, _UPPER, _DIGIT, _SYMBOL = range(4)
_BIAS_SLOT = 0


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte >= 128 or character.islower():
        return _LOWER
    return _UPPER if character.isupper() else _DIGIT if character.isdigit() else _SYMBOL


_SHAPE_CLASSES = build_byte_class_table(_classify_byte)
_WORD_CLASSES = build_byte_class_table(
    lambda b: 0 if b in WHITESPACE else 1 + (_classify_byte(b) == _SYMBOL)
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    `max_examples` caps the number of labelled documents used for training; larger sets are sampled
    by a hash of the id. `alpha` and `beta` control the per-coordinate learning rate, and `l1` and
    `l2` are the regularisation strengths.
    """

    max_examples: int = 20_000
    longest_ngram: int = 2
    hash_bits: int = 18
    shards: int = 4
    passes: int = 4
    alpha: float = 4.0
    beta: float = 0.3
    l1: float = 0.02
    l2: float = 0.001


@dataclass(frozen=True)
class QualityModel:
    """A trained model: one weight per hashed feature, and the config used to extract features."""

    weights: np.ndarray
    training: TrainingConfig


def train_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a classifier on `docs(doc_id, text)` and the 0/1 labels in `labels(doc_id, quality)`.

    Null ids, null labels and labels with no matching document are ignored. Duplicate ids are
    merged into one example with the mean label and the maximum text. With no training examples,
    every score is 0.5. The model does not depend on row order or partitioning.
    """
    spark = docs.sparkSession
    examples = stage(_build_training_examples(docs, labels, training))
    state = compress(np.zeros(2 << training.hash_bits, np.float32))
    for _ in range(training.passes):
        broadcast_state = spark.sparkContext.broadcast(state)

        def train_shard(shard: pa.Table) -> pa.Table:
            return _serialize_state(
                _train_on_shard(
                    shard, _deserialize_state(broadcast_state.value), training
                )
            )

        # Each shard produces one fixed-size state, and only their mean is collected to the driver.
        states = examples.groupBy("shard").applyInArrow(train_shard, "state binary")
        for row in (
            states.groupBy().applyInArrow(_average_states, "state binary").collect()
        ):
            state = bytes(row.state)
        broadcast_state.unpersist()
    return QualityModel(
        _compute_weights(*_deserialize_state(state), training).astype(np.float32),
        training,
    )


def with_quality_score(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with the predicted probability of label 1 for the full text.

    Only `text` is read. A null or empty text is scored from the bias term alone.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    training = model.training

    def score_batch(texts: pa.Array) -> pa.Array:
        slots, values, offsets = _extract_features(texts, training)
        return pa.array(
            _sigmoid(np.add.reduceat(weights.value[slots] * values, offsets[:-1]))
        )

    return docs.withColumn(output_col, make_text_udf(score_batch, "double")("text"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, with their columns unchanged."""
    scored = with_quality_score(docs.select("text", struct("*").alias("doc")), model)
    return scored.filter(col("score") >= threshold).select("doc.*")


def _extract_features(
    texts: pa.Array, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' sparse features in CSR form: slots (feature indices), values, row offsets.

    Runs of symbols count as words. Each word is hashed once verbatim and once by its shape (the
    classes of its first and last byte, and whether it repeats the previous word), so that the
    model generalises to unseen words. Each value is the square root of the slot's relative
    frequency among the text's n-grams, which gives every row unit L2 norm, excluding the bias.
    """
    words, word_offsets = split_words(texts, _WORD_CLASSES)
    words = words.dictionary_encode()
    word_ids = words.indices.to_numpy()
    vocab_bytes, vocab_offsets = get_text_buffer(words.dictionary)
    byte_classes = classify_bytes(vocab_bytes, _SHAPE_CLASSES)
    shapes = (
        1 + 4 * byte_classes[vocab_offsets[:-1]] + byte_classes[vocab_offsets[1:] - 1]
    )[word_ids].astype(np.uint64)
    word_rows = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    shapes[1:][
        (word_ids[1:] == word_ids[:-1]) & (word_rows[1:] == word_rows[:-1])
    ] += 16

    n_features = 1 << training.hash_bits
    flat_indices = [np.arange(len(texts)) * n_features + _BIAS_SLOT]
    for hashes in (hash_words(words.dictionary)[word_ids], extend_hash(shapes, shapes)):
        ngrams = hashes
        for shift in range(training.longest_ngram):
            if shift:
                ngrams = extend_hash(ngrams[:-1], hashes[shift:])
            slots = np.maximum(ngrams.view(np.int64) & (n_features - 1), _BIAS_SLOT + 1)
            flat_indices.append(
                (word_rows[shift:] * n_features + slots)[
                    word_rows[shift:] == word_rows[: len(ngrams)]
                ]
            )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows = flat_indices >> training.hash_bits
    slots = flat_indices & (n_features - 1)
    values = np.where(
        slots == _BIAS_SLOT, 1.0, np.sqrt(counts / np.bincount(rows, counts)[rows])
    )
    return slots, values, np.searchsorted(rows, np.arange(len(texts) + 1))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Sample and featurise labelled documents into `(shard, turn, label, slots, values)` rows."""
    sampled_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(training.max_examples)
    )
    sort_key = xxhash64("doc_id", "text").alias("turn")
    labelled_docs = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select(
            pmod(sort_key, lit(training.shards)).alias("shard"),
            sort_key,
            "label",
            "text",
        )
    )
    schema = (
        "shard long, turn long, label double, slots array<int>, values array<float>"
    )
    return labelled_docs.mapInArrow(partial(_featurise_batches, training), schema)


def _featurise_batches(
    training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, MEGABYTE):
        slots, values, offsets = _extract_features(batch["text"], training)
        feature_cols = to_list_array(slots.astype(np.int32), offsets), to_list_array(
            values.astype(np.float32), offsets
        )
        yield pa.record_batch(
            [*batch.columns[:3], *feature_cols],
            ["shard", "turn", "label", "slots", "values"],
        )


def _deserialize_state(packed: bytes) -> np.ndarray:
    return decompress(packed, np.float32).reshape(2, -1).astype(np.float64)


def _serialize_state(state: np.ndarray) -> pa.Table:
    return pa.table({"state": [compress(state.astype(np.float32).ravel())]})


def _average_states(states: pa.Table) -> pa.Table:
    return _serialize_state(
        sum(map(_deserialize_state, sorted(states["state"].to_pylist()))) / len(states)
    )


def _train_on_shard(
    shard: pa.Table, state: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Train one epoch on a shard. `state` holds each slot's adjusted and squared gradient sums."""
    grad_sums, sq_grad_sums = state
    (all_slots, offsets), (all_values, _) = from_list_array(
        shard["slots"]
    ), from_list_array(shard["values"])
    labels = shard["label"].to_numpy()
    for row in np.argsort(shard["turn"].to_numpy()):
        row_slice = slice(offsets[row], offsets[row + 1])
        slots = all_slots[row_slice]
        values = all_values[row_slice]
        old_sq_sums = sq_grad_sums[slots]
        weights = _compute_weights(grad_sums[slots], old_sq_sums, training)
        gradient = (_sigmoid((weights * values).sum()) - labels[row]) * values
        new_sq_sums = old_sq_sums + gradient**2
        grad_sums[slots] += (
            gradient
            - weights * (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / training.alpha
        )
        sq_grad_sums[slots] = new_sq_sums
    return state


def _compute_weights(
    grad_sums: np.ndarray, sq_grad_sums: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Return the weights that minimise the cumulative regularised loss; L1 zeroes most of them."""
    soft_thresholded = np.sign(grad_sums) * np.maximum(
        np.abs(grad_sums) - training.l1, 0
    )
    return -soft_thresholded / (
        (training.beta + np.sqrt(sq_grad_sums)) / training.alpha + training.l2
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
