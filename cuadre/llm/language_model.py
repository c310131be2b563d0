"""Score a corpus with an unpruned, fully distributed n-gram model trained on that same corpus.

1. Documents are grouped into blocks of a few megabytes and stored as streams of token IDs.
2. Each block sends its distinct n-grams and their local counts to shards, partitioned by hash range.
   This pre-aggregation means an n-gram is sent once per block, however frequent it is.
3. Each shard sums the counts and replies to every block with the totals for the n-grams it requested.
4. Each block builds its part of the backoff automaton from those totals and scores its token stream.

When the number of shards exceeds a block's maximum fan-out, requests pass through levels of relays.
Each relay merges the requests of a few senders for one hash range and splits that range further.
This keeps the number of requests linear in the corpus size and avoids fan-in from all blocks.

Words and n-grams are identified by 63 bits of a hash.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from cuadre.llm.backoff import (
    END_TOKEN,
    BackoffAutomaton,
    Ngrams,
    Smoothing,
    extract_ngrams,
)
from cuadre.llm.batches import (
    MEGABYTE,
    WHITESPACE,
    to_list_array,
    sizes_to_offsets,
    build_byte_class_table,
    extend_hash,
    hash_words,
    rebatch_by_size,
    split_words,
)
from cuadre.llm.packing import (
    PACKED_RUN_TYPE,
    compress,
    decompress,
    pack_runs,
    unpack_runs,
)
from cuadre.operators.lineage import stage

_WORD_BYTE_CLASSES = build_byte_class_table(lambda byte: byte not in WHITESPACE)
_END_TOKEN_BYTES = b"\n"
# With about a million n-grams per block, the deltas between sorted hashes fit in six bytes.
_GAP_BYTES = 6
_UNIGRAM_FLAG = np.uint64(1)

_BLOCK_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, words binary, stream binary,"
    " n_tokens long, train_tokens long"
)
_REQUEST_SCHEMA = f"sender long, shard long, first_key long, gaps {PACKED_RUN_TYPE}, counts {PACKED_RUN_TYPE}"
_REPLY_SCHEMA = f"sender long, shard long, totals {PACKED_RUN_TYPE}, known_words long"
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def score_with_corpus_model(
    docs: DataFrame,
    order: int = 2,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 8 * MEGABYTE,
    ngrams_per_shard: int = 2_000_000,
    max_fan_out: int = 16_384,
) -> DataFrame:
    """Train on the rows of `(doc_id, text, held_out)` that are not held out, then score all rows.

    Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token.
    Null or empty text yields only the end token. Each output row contains:

    - `doc_id` and `held_out`, with a null `held_out` treated as false;
    - `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (the corpus-wide total);
    - `base_score`: the log10 probability under a unigram model with add-one smoothing;
    - `score`: the log10 probability under the n-gram model of the given `order`.

    Duplicate rows are trained on and scored once per occurrence, and IDs may be null. With no
    training data, both scores are 0. Other columns are ignored, and empty input gives empty output.
    `block_bytes` and `ngrams_per_shard` bound memory per task, and `max_fan_out` bounds the number
    of requests per block or relay. None of them affects the scores.
    """
    if order < 1 or max_fan_out < 2:
        raise ValueError(
            "the order of an n-gram model is at least 1, and the fan-out at least 2"
        )
    held_out = coalesce("held_out", lit(False)).alias("held_out")
    blocks = stage(
        docs.select(col("doc_id").cast("long"), held_out, "text")
        .mapInArrow(
            lambda batches: map(_encode_block, rebatch_by_size(batches, block_bytes)),
            _BLOCK_SCHEMA,
        )
        .withColumn("block", monotonically_increasing_id())
    )
    total_tokens, train_tokens = _sum_columns(blocks, "n_tokens", "train_tokens")
    n_shards = 1 + order * total_tokens // ngrams_per_shard
    depth = max(1, math.ceil(math.log(n_shards, max_fan_out)))
    fan_out = math.ceil(n_shards ** (1 / depth))
    requests = blocks.mapInArrow(
        partial(_emit_count_requests, order=order, shards=fan_out), _REQUEST_SCHEMA
    )
    replies = _resolve_count_requests(
        requests, fan_out, fan_out, relays=fan_out ** (depth - 1)
    )
    (vocab_size,) = _sum_columns(replies, "known_words")

    def score_group(block: pa.Table, block_replies: pa.Table) -> pa.Table:
        (row,) = block.to_pylist()
        return _score_block(
            row, block_replies, order, smoothing, train_tokens, vocab_size
        )

    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("sender"))
        .applyInArrow(score_group, _SCORE_SCHEMA)
    )


def _resolve_count_requests(
    requests: DataFrame, shards: int, fan_out: int, relays: int
) -> DataFrame:
    """Return staged replies to requests over `shards` hash ranges, with `relays` relays per range."""
    if relays == 1:
        return stage(
            requests.groupBy("shard").applyInArrow(
                _aggregate_shard_counts, _REPLY_SCHEMA
            )
        )

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        keys, counts, *_ = _merge_requests(relay_requests)
        request_batch = _partition_requests(
            relay_requests["relay"][0].as_py(), keys, counts, shards * fan_out
        )
        return pa.Table.from_batches([request_batch])

    def route_replies(relay_requests: pa.Table, replies: pa.Table) -> pa.Table:
        *_, key_indices, offsets = _merge_requests(relay_requests)
        totals, _ = unpack_runs(replies.sort_by("shard")["totals"])
        vocab_size = pc.sum(replies["known_words"]).as_py()
        return _build_replies(
            relay_requests, pack_runs(totals[key_indices], offsets), vocab_size
        )

    relay_id = pmod(xxhash64("sender"), lit(relays))
    requests_by_relay = stage(requests.withColumn("relay", relay_id)).groupBy(
        "shard", "relay"
    )
    forwarded_requests = requests_by_relay.applyInArrow(
        forward_requests, _REQUEST_SCHEMA
    )
    replies = _resolve_count_requests(
        forwarded_requests, shards * fan_out, fan_out, relays // fan_out
    )
    replies_by_relay = replies.withColumn(
        "wider", expr(f"shard DIV {fan_out}")
    ).groupBy("wider", "sender")
    return stage(
        requests_by_relay.cogroup(replies_by_relay).applyInArrow(
            route_replies, _REPLY_SCHEMA
        )
    )


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Encode documents as one block row. Frequent words get small IDs, which compress well."""
    words, offsets = split_words(pc.ascii_lower(docs["text"]), _WORD_BYTE_CLASSES)
    words = pa.concat_arrays([pa.array([_END_TOKEN_BYTES]), words]).dictionary_encode()
    stream = np.insert(words.indices.to_numpy()[1:], offsets, END_TOKEN)
    hashes = hash_words(words.dictionary)
    frequencies = np.bincount(stream)
    frequencies[END_TOKEN] = len(stream)
    frequency_order = np.lexsort((hashes, -frequencies))
    doc_lengths = np.diff(offsets) + 1
    block_offsets = np.array([0, len(docs)])
    return pa.record_batch(
        {
            "doc_ids": to_list_array(docs["doc_id"], block_offsets),
            "held_out": to_list_array(docs["held_out"], block_offsets),
            "words": [compress(np.diff(hashes[frequency_order], prepend=np.uint64(0)))],
            "stream": [compress(np.argsort(frequency_order).astype(np.int32)[stream])],
            "n_tokens": [doc_lengths.sum()],
            "train_tokens": [
                doc_lengths[~docs["held_out"].to_numpy(zero_copy_only=False)].sum()
            ],
        }
    )


def _decode_block(
    block: dict, order: int
) -> tuple[np.ndarray, list[Ngrams], np.ndarray]:
    """Return a block's token stream, its n-grams by level, and their global keys in level order."""
    stream = decompress(block["stream"], np.int32)
    doc_lengths = np.diff(np.flatnonzero(stream == END_TOKEN), prepend=-1)
    levels = extract_ngrams(
        stream, ~np.repeat([True, *block["held_out"]], doc_lengths), order
    )
    hashes = [np.cumsum(decompress(block["words"], np.uint64))]
    for level in levels[1:]:
        hashes.append(extend_hash(hashes[-1][level.prefix], hashes[0][level.token]))
    keys = np.concatenate(hashes) & ~_UNIGRAM_FLAG
    keys[: len(hashes[0])] |= _UNIGRAM_FLAG
    return stream, levels, keys


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_struct_array() for batch in batches):
        block = row.as_py()
        _, levels, keys = _decode_block(block, order)
        sort_indices = np.argsort(keys)
        counts = np.concatenate([level.count for level in levels])
        yield _partition_requests(
            block["block"], keys[sort_indices], counts[sort_indices], shards
        )


def _partition_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Range-partition sorted keys and their counts into one request per destination shard."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).view(
        np.int64
    )
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    deltas = np.diff(keys, prepend=keys[0])
    offsets = np.append(starts, len(keys))
    deltas[starts] = 0
    return pa.record_batch(
        {
            "sender": np.full(len(starts), sender),
            "shard": shard_ids[starts],
            "first_key": keys[starts].view(np.int64),
            "gaps": pack_runs(deltas, offsets, _GAP_BYTES),
            "counts": pack_runs(counts, offsets),
        }
    )


def _merge_requests(requests: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the distinct keys, their summed counts, each requested key's index, and request offsets."""
    deltas, offsets = unpack_runs(requests["gaps"], _GAP_BYTES)
    keys = np.cumsum(deltas)
    key_shifts = requests["first_key"].to_numpy().view(np.uint64) - keys[offsets[:-1]]
    keys, key_indices = np.unique(
        keys + np.repeat(key_shifts, np.diff(offsets)), return_inverse=True
    )
    counts = np.zeros(len(keys), np.uint64)
    np.add.at(counts, key_indices, unpack_runs(requests["counts"])[0])
    return keys, counts, key_indices, offsets


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Sum the n-gram counts sent to one shard and reply to each request with the totals."""
    keys, totals, key_indices, offsets = _merge_requests(requests)
    vocab_size = np.count_nonzero(totals[keys & _UNIGRAM_FLAG != 0])
    return _build_replies(requests, pack_runs(totals[key_indices], offsets), vocab_size)


def _build_replies(
    requests: pa.Table, totals: pa.StructArray, vocab_size: int
) -> pa.Table:
    """Build one reply per request. Only the first includes the partial training vocabulary size."""
    vocab_sizes = np.zeros(len(requests), np.int64)
    vocab_sizes[0] = vocab_size
    reply_columns = {"totals": totals, "known_words": vocab_sizes}
    return pa.table(
        {"sender": requests["sender"], "shard": requests["shard"]} | reply_columns
    )


def _score_block(
    block: dict,
    replies: pa.Table,
    order: int,
    smoothing: Smoothing,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    stream, levels, keys = _decode_block(block, order)
    totals = np.empty(len(keys), np.int64)
    totals[np.argsort(keys)] = unpack_runs(replies.sort_by("shard")["totals"])[0]
    counts = np.split(
        totals, sizes_to_offsets([len(level.token) for level in levels])[1:-1]
    )
    unigram_probs = (counts[0] + 1) / (train_tokens + vocab_size + 1)
    automaton = BackoffAutomaton(levels, counts, unigram_probs, smoothing)
    end_positions = np.flatnonzero(stream == END_TOKEN)
    sum_per_doc = partial(np.add.reduceat, indices=end_positions[:-1] + 1)
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "held_out": block["held_out"],
            "n_tokens": np.diff(end_positions),
            "n_known": sum_per_doc((counts[0] > 0)[stream], dtype=np.int64),
            "train_tokens": np.full(len(end_positions) - 1, train_tokens),
            "base_score": sum_per_doc(np.log10(unigram_probs)[stream]),
            "score": sum_per_doc(automaton.log_probabilities(stream)),
        }
    )
