"""Pack documents into fixed-capacity training sequences, splitting only those that do not fit.

Best-fit decreasing (Ding et al. 2024) treats equal-length pieces as interchangeable, so it runs on
the length histogram, which has at most `capacity` entries regardless of corpus size (Krell et
al. 2021). The resulting plan lists slot ranges for each length. Each piece is ranked among the
pieces of the same length and assigned to the slot with that rank.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cuadre.llm.batches import sizes_to_offsets, concat_ranges, rebatch_by_size
from cuadre.llm.pieces import (
    BATCH_BYTES,
    build_token_ids_array,
    token_ids_type,
    cache_per_worker,
)
from cuadre.llm.token_records import build_library_encoder
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import collect_ordered_list

# Pieces are ranked in salt buckets that each hold at most about 1 / _SALT_BUCKET_BUDGET of them.
_SALT_BUCKET_BUDGET = 1 << 16
_MIN_SALT_BUCKET_SIZE = 32


class SlotRange(NamedTuple):
    """The slots for pieces of a given `length` whose rank is in `[first_rank, end_rank)`.

    The pieces fill consecutive sequences starting at `first_sequence`. Each sequence holds
    `per_sequence` contiguous pieces starting at `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    first_offset: int
    per_sequence: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    packed: bool = False,
) -> DataFrame:
    """Split documents with `split_documents` and assign the pieces to sequences with `place_pieces`."""
    return place_pieces(
        split_documents(docs, tokenizer_path, end_id, capacity, packed), capacity
    )


def pack_encoded(encoded_docs: DataFrame, end_id: int, capacity: int) -> DataFrame:
    """Pack pre-tokenized `(doc_id, token_ids)` rows, with the same output as `pack_documents`.

    A null `token_ids` array is treated as empty.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    num_tokens = size("token_ids")
    unused_capacity = pmod(-num_tokens, lit(capacity))

    def build_piece(end: Column, index: Column) -> Column:
        length = least(end, lit(capacity))
        return struct(
            index.alias("piece"),
            (end - length).cast("long").alias("start"),
            length.cast("long").alias("length"),
            F.slice("token_ids", end - length + 1, length).alias("token_ids"),
        )

    terminated_ids = concat(coalesce("token_ids", array()), array(lit(end_id))).alias(
        "token_ids"
    )
    pieces = transform(
        sequence(capacity - unused_capacity, num_tokens, lit(capacity)), build_piece
    )
    documents = encoded_docs.select(col("doc_id").cast("long"), terminated_ids)
    return place_pieces(documents.select("doc_id", inline(pieces)), capacity)


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    packed: bool = False,
) -> DataFrame:
    """Tokenize each full text and split it into `(doc_id, piece, start, length, token_ids)` rows.

    Documents are encoded without special tokens and terminated with `end_id`. Only documents longer
    than `capacity` are split, and only their first piece can be shorter than `capacity`. `start` is
    the piece's token offset within the document. With `packed`, the ids are a single binary value
    of little-endian unsigned 32-bit integers.

    Null or empty text encodes to just `end_id`. Every row is treated as a document, including
    duplicates and rows with a null id. Other columns are ignored, and empty input yields no rows.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(docs.sparkSession, definition, build_library_encoder)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BATCH_BYTES):
            ids, offsets = get_encoder()(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            ends = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            pieces = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "token_ids": build_token_ids_array(
                    terminated_ids, sizes_to_offsets(lengths), packed
                ),
            }
            yield pa.record_batch(pieces)

    schema = f"doc_id long, piece int, start long, length long, token_ids {token_ids_type(packed)}"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_and_split, schema
    )


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign pieces to sequences, adding or replacing the `sequence_id` and `offset` columns.

    Sequences are packed by best-fit decreasing, with pieces laid out contiguously from offset 0.
    Sequence ids are not consecutive. Equal-length pieces are assigned in hash order. Other columns
    pass through, and duplicate rows are placed separately. A `length` that is null or outside the
    range 1 to `capacity` raises `ValueError`.

    The input is materialized once. Full-length pieces need no rank and are never shuffled.
    """
    staged = stage(
        pieces.select(
            struct("*").alias("row"),
            col("length").cast("long"),
            monotonically_increasing_id().alias("number"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    histogram.pop(capacity, None)

    schema = pa.schema(dict.fromkeys(SlotRange._fields, pa.int64()))
    plan_rows = [slot_range._asdict() for slot_range in plan_slots(histogram, capacity)]
    plan = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(plan_rows, schema))
    is_full = col("length") == capacity
    slot_index = col("rank") - col("first_rank")
    partial_pieces = (
        _with_rank(staged.filter(~is_full), histogram, capacity)
        .join(broadcast(plan), "length")
        .filter((slot_index >= 0) & (col("rank") < col("end_rank")))
        .select(
            "row",
            col("first_sequence")
            + call_function("div", slot_index, col("per_sequence")),
            col("first_offset") + slot_index % col("per_sequence") * col("length"),
        )
    )
    # Planned ids start at 0 and there is at most one per piece, so this offset avoids collisions.
    full_sequence_id = col("number") + sum(histogram.values())
    full_pieces = staged.filter(is_full).select(
        "row", full_sequence_id, lit(0).cast("long")
    )
    placed = full_pieces.union(partial_pieces).toDF("row", "sequence_id", "offset")
    row = col("row").withField("sequence_id", col("sequence_id"))
    return placed.select(row.withField("offset", col("offset")).alias("row")).select(
        "row.*"
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Build `(sequence_id, token_ids, doc_ids, lengths)` from `pack_documents(packed=False)` output.

    `doc_ids` and `lengths` describe the pieces in order, for building attention masks. Each group
    is a single sequence, so its size is bounded by the capacity.
    """
    piece = struct("token_ids", "doc_id", "length")
    sequences = placed_pieces.groupBy("sequence_id").agg(
        collect_ordered_list(piece, ["offset"]).alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        flatten("pieces.token_ids").alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Sequences with identical layouts are handled as one group. Each length adds at most two groups,
    and filling a group with as many pieces as fit uses over half of its free space, so the plan has
    `O(capacity * log2(capacity))` slot ranges.
    """
    plan, num_sequences = [], 0
    # Groups are (free space, first sequence id, sequence count), sorted by ascending free space.
    groups: list[tuple[int, int, int]] = []
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit_index = bisect_left(groups, (length,))
            if best_fit_index < len(groups):
                free_space, first_id, group_size = groups.pop(best_fit_index)
            else:
                free_space = capacity
                first_id = num_sequences
                group_size = -(-remaining // (capacity // length))
                num_sequences += group_size
            per_sequence = min(free_space // length, remaining)
            used = min(group_size, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + used * per_sequence,
                    first_id,
                    capacity - free_space,
                    per_sequence,
                )
            )
            rank += used * per_sequence
            insort(groups, (free_space - per_sequence * length, first_id, used))
            if used < group_size:
                insort(groups, (free_space, first_id + used, group_size - used))
    return plan


def _with_rank(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add each piece's zero-based `rank` among the pieces of the same length.

    To avoid skew, frequent lengths are salted into buckets that are ranked independently and then
    offset by cumulative counts. There are at most `_SALT_BUCKET_BUDGET + capacity` buckets, so
    their offsets are broadcast.
    """
    row_hash = xxhash64("number")
    salted = pieces.withColumn(
        "slice", pmod(row_hash, _salt_bucket_count(histogram, capacity))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    )
    bucket_offsets = (
        salted.groupBy("length", "slice")
        .count()
        .select(
            "length", "slice", (cumulative_count - col("count")).alias("ranked_before")
        )
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "slice").orderBy(row_hash, "number")
    )
    return salted.join(broadcast(bucket_offsets), ["length", "slice"]).select(
        "row", "length", (col("ranked_before") + rank_in_bucket - 1).alias("rank")
    )


def _salt_bucket_count(histogram: Mapping[int, int], capacity: int) -> Column:
    """Return the number of salt buckets for each row's `length`."""
    bucket_size = max(
        _MIN_SALT_BUCKET_SIZE, -(-sum(histogram.values()) // _SALT_BUCKET_BUDGET)
    )
    bucket_counts = (
        histogram.get(length, 0) // bucket_size + 1 for length in range(capacity + 1)
    )
    return expr(f"array({', '.join(map(str, bucket_counts))})[CAST(length AS INT)]")
