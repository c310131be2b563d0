"""Exact top-k BM25 search over a corpus, using integer arithmetic.

1. Full-document term vectors are partitioned into shards of bounded size. Each shard stores its
   own vocabulary, its clustered posting lists and their summaries (see `posting_blocks`).
   A frequent term's posting list is thus spread across all shards, and postings are never shuffled.
2. Spark aggregates the per-shard document frequencies into a table of term weights and joins the
   query terms to it. No single process ever holds the full corpus vocabulary.
3. Each task searches its shards, pruning blocks whose upper bound is below the current top-k scores,
   and emits only its local top-k results. Searching needs only the stored index, not the texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    log,
    nullif,
    octet_length,
    pmod,
    xxhash64,
)

from cuadre.llm.batches import (
    MEGABYTE,
    build_byte_class_table,
    from_list_array,
    rebatch_by_size,
    split_words,
)
from cuadre.llm.posting_blocks import (
    SHARD_SCHEMA,
    TERM_BITS,
    BlockingConfig,
    TopKDocuments,
    Shard,
    build_shard,
)
from cuadre.operators.joins import skew_join, union_all
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import top_per_group, with_running_total
from cuadre.session import make_scratch_path
from cuadre.sources.files import Folder

_TERM_BYTE_CLASSES = build_byte_class_table(
    lambda byte: byte >= 0x80 or chr(byte).isalnum()
)
# Sentinel for a null doc_id in the index; it sorts first.
_NO_ID = -(2**63)
# Per-document overhead toward the shard size, in postings. This bounds posting list length.
_POSTINGS_PER_DOCUMENT = 32
_BATCH_BYTES = 2 * MEGABYTE
_FILTER_SLOTS = 1 << 22
# Matches the seed used by Spark's `xxhash64`.
_HASH_SEED = 42


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: `k1` in tenths and `b` in percent.

    Let `N` be the number of documents with at least one term, `L` their total length in terms, `df`
    a term's document frequency, and `tf` its frequency in a document of length `n`. Each occurrence
    of the term in a query adds

        floor(1000 * ln((2 * N + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + k1_tenths * m))

    to that document's score, where `m` is `100 - b_percent + b_percent * n * N // L`.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 must not be negative, and b is from 0 to 100 percent")


@dataclass(frozen=True)
class LexicalIndex:
    """A stored inverted index: its `shards`, and the IDF `weights` of its terms as `(term, weight)`.

    If `slots` is set, the index contains only the terms that hash to one of those slots.
    """

    shards: DataFrame
    weights: DataFrame
    slots: DataFrame | None = None


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top_k: int = 10,
    scoring: BM25Params = BM25Params(),
    blocking: BlockingConfig = BlockingConfig(),
    query_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Return the `top_k` documents for each item's text as `(item_id, rank, doc_id, score)`.

    `docs` has `(doc_id, text)` and `items` has `(item_id, text)`; other columns are ignored. Terms
    are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Only positive
    scores are returned, and ties are broken by ascending doc_id, nulls first.

    Null and empty texts have no terms. Every row of `docs` is a document, including duplicates.
    Items are deduplicated, and different texts with the same item_id, which may be null, are ranked
    separately. If either input is empty, the result is empty.

    This builds a single-use index for these items. Use `build_index` for a reusable one.
    """
    index = build_index(docs, scoring=scoring, blocking=blocking, only_for=items)
    return search(index, items, top_k, query_bytes)


def build_index(
    docs: DataFrame,
    path: str | None = None,
    scoring: BM25Params = BM25Params(),
    blocking: BlockingConfig = BlockingConfig(),
    only_for: DataFrame | None = None,
) -> LexicalIndex:
    """Index all documents, writing to the new directory `path` if given. Scans the texts twice.

    If `only_for`, a DataFrame of queries, is given, most terms absent from its `text` column are
    filtered out. This shrinks the index without changing scores for queries that use only those
    queries' terms. `search` rejects any query containing a term that was filtered out.

    A text with over eight million distinct terms to index fails the job instead of dropping terms.
    """
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("long"), "text")
    path, (n_docs, n_terms) = path or make_scratch_path(spark, "lexical"), _corpus_size(
        docs
    )
    slots = (
        None if only_for is None else stage(_term_slots(only_for), path=f"{path}/slots")
    )
    term_filter = spark.sparkContext.broadcast(
        None if slots is None else _build_term_filter(slots)
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vectors in _rebatch_by_postings(
            _compute_term_vectors(batches, term_filter.value), blocking.shard_postings
        ):
            yield _build_shard(vectors, n_docs, n_terms, scoring, blocking)

    schema = f"{SHARD_SCHEMA}, term array<binary>, holders array<long>"
    shards = stage(
        docs.mapInArrow(index_partition, schema), large_rows=True, path=f"{path}/shards"
    )
    idf = floor(1000 * log((2 * n_docs + 2) / (2 * F.sum("holders") + 1))).alias(
        "weight"
    )
    weights = (
        shards.select(inline(arrays_zip("term", "holders"))).groupBy("term").agg(idf)
    )
    return LexicalIndex(shards, stage(weights, path=f"{path}/weights"), slots)


def read_index(spark: SparkSession, path: str) -> LexicalIndex:
    """Load the index that `build_index` wrote to `path`."""
    table_names = ["shards", "weights", *filter(Folder(spark, path).exists, ["slots"])]
    return LexicalIndex(*(spark.read.parquet(f"{path}/{name}") for name in table_names))


def search(
    index: LexicalIndex,
    items: DataFrame,
    top_k: int = 10,
    query_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Search an existing index, returning the same rows as `rank_documents`.

    Items are broadcast one block of about `query_bytes` at a time, and each block requires a scan
    of the shards. Raises `ValueError` if any of the items' terms was filtered out of the index.
    """
    if top_k < 1:
        raise ValueError(f"ask for at least one document, not {top_k}")
    if (
        index.slots is not None
        and not _term_slots(items).subtract(index.slots).isEmpty()
    ):
        raise ValueError(
            "this index was built only for other queries, and would miss documents"
        )
    distinct_items = items.select("item_id", "text").distinct()
    query_size = coalesce(octet_length("text"), lit(0)) + 1
    # Use the running total of query sizes (each query's end offset) as its unique ID.
    queries = stage(
        with_running_total(
            distinct_items, [], distinct_items.columns, query_size, "query"
        )
    )
    weighted_terms = stage(
        skew_join(
            _count_query_terms(queries), index.weights.filter(col("weight") > 0), "term"
        )
        .select("query", "term", (col("weight") * col("count")).alias("weight"))
        .withColumn("block", call_function("div", col("query"), lit(query_bytes)))
    )
    block_results = []
    for (block_id,) in weighted_terms.select("block").distinct().collect() or [(0,)]:
        block_terms = (
            weighted_terms.filter(col("block") == block_id)
            .drop("block")
            .toArrow()
            .sort_by("query")
        )
        query_block = items.sparkSession.sparkContext.broadcast(block_terms)
        block_results.append(stage(_search_block(index.shards, query_block, top_k)))
        query_block.unpersist()
    results_df = union_all(block_results).join(
        queries.select("query", "item_id"), "query"
    )
    doc_id = nullif("doc_id", lit(_NO_ID)).alias("doc_id")
    return results_df.select("item_id", "rank", doc_id, "score")


def _search_block(shards: DataFrame, query_block: Broadcast, top_k: int) -> DataFrame:
    """Return `(query, doc_id, score, rank)` for a `(query, term, weight)` table sorted by query."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, starts = np.unique(
            query_block.value["query"].to_numpy(), return_index=True
        )
        weights = query_block.value["weight"].to_numpy()
        collectors = [TopKDocuments(top_k) for _ in query_ids]
        for batch in batches:
            for shard, vocabulary in zip(Shard.from_rows(batch), batch["term"]):
                term_ids = pc.index_in(query_block.value["term"], vocabulary.values)
                term_ids = term_ids.fill_null(-1).to_numpy().astype(np.int64)
                for collector, (start, end) in zip(
                    collectors, pairwise([*starts, len(term_ids)])
                ):
                    matched_indices = start + np.flatnonzero(term_ids[start:end] >= 0)
                    shard.search(
                        term_ids[matched_indices], weights[matched_indices], collector
                    )
        if collectors:
            columns = {
                "query": np.repeat(
                    query_ids, [len(collector.scores) for collector in collectors]
                ),
                "doc_id": np.concatenate(
                    [collector.doc_ids for collector in collectors]
                ),
                "score": np.concatenate([collector.scores for collector in collectors]),
            }
            yield pa.record_batch(columns)

    candidates_df = shards.drop("holders").mapInArrow(
        search_shards, "query long, doc_id long, score long"
    )
    return top_per_group(
        candidates_df, ["query"], [desc("score"), "doc_id"], top_k, "rank"
    )


def _build_shard(
    vectors: pa.Table,
    n_docs: int,
    n_terms: int,
    scoring: BM25Params,
    blocking: BlockingConfig,
) -> pa.RecordBatch:
    """Build a shard row from term vectors, with terms by descending document frequency (`holders`)."""
    (term_freqs, offsets), b = from_list_array(vectors["count"]), scoring.b_percent
    encoded = pc.list_flatten(vectors["term"]).combine_chunks().dictionary_encode()
    if len(encoded.dictionary) >> TERM_BITS:
        raise ValueError(
            f"document {vectors['doc_id'][-1]} has too many distinct terms to index"
        )
    doc_freqs = np.bincount(encoded.indices.to_numpy())
    frequency_order = np.argsort(-doc_freqs, kind="stable")
    term_ids = np.argsort(frequency_order)[encoded.indices.to_numpy()]
    doc_indices = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    length_norms = np.array(
        [100 - b + b * n * n_docs // n_terms for n in vectors["length"].to_pylist()]
    )
    tf_scores = (
        10**9
        * term_freqs
        // (1000 * term_freqs + scoring.k1_tenths * length_norms[doc_indices])
    )
    doc_ids = vectors["doc_id"].fill_null(_NO_ID).to_numpy()
    row = build_shard(doc_ids, doc_indices, term_ids, tf_scores, blocking).to_row()
    for name, values in (("term", encoded.dictionary), ("holders", doc_freqs)):
        column = pa.ListArray.from_arrays(
            [0, len(frequency_order)], values.take(frequency_order)
        )
        row = row.append_column(name, column)
    return row


def _corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Return the number of documents with at least one term, and their total term count."""

    def compute_doc_lengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            yield pa.record_batch({"length": np.diff(_split_terms(batch["text"])[1])})

    lengths_df = (
        docs.select("text")
        .mapInArrow(compute_doc_lengths, "length long")
        .filter(col("length") > 0)
    )
    n_docs, n_terms = lengths_df.agg(count("*"), F.sum("length")).first()
    return n_docs, n_terms or 0


def _term_slots(queries: DataFrame) -> DataFrame:
    """Return the distinct filter `slot` values that the terms in `text` hash to."""
    slot = pmod(xxhash64("term"), lit(_FILTER_SLOTS)).cast("int").alias("slot")
    return (
        _count_query_terms(queries.select(lit(0).alias("query"), "text"))
        .select(slot)
        .distinct()
    )


def _build_term_filter(slots: DataFrame) -> np.ndarray:
    """Convert the slots to a boolean mask whose size is independent of the number of queries."""
    term_filter = np.zeros(_FILTER_SLOTS, bool)
    term_filter[slots.toArrow()["slot"].to_numpy()] = True
    return term_filter


def _count_query_terms(queries: DataFrame) -> DataFrame:
    """Return `(query, term, count)` for each distinct term in each row's `text`."""
    schema = "query long, length long, term array<binary>, count array<long>"
    vectors = queries.select(col("query").cast("long"), "text").mapInArrow(
        _compute_term_vectors, schema
    )
    return vectors.select("query", inline(arrays_zip("term", "count")))


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts), _TERM_BYTE_CLASSES)


def _compute_term_vectors(
    batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with its `length` in terms and arrays of each distinct `term` and its `count`.

    Only terms that pass the `wanted` filter are included, and rows with no such terms are dropped.
    """
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        words, word_offsets = _split_terms(batch["text"])
        encoded = words.dictionary_encode()
        terms = encoded.dictionary
        term_ids = encoded.indices.to_numpy()
        row_term_keys = (
            np.repeat(np.arange(len(batch)), np.diff(word_offsets)) << 32 | term_ids
        )
        if wanted is not None:
            term_bytes = terms.to_numpy(zero_copy_only=False)
            slots = [
                xxhash.xxh64_intdigest(term, _HASH_SEED) % len(wanted)
                for term in term_bytes
            ]
            row_term_keys = row_term_keys[wanted[slots][term_ids]]
        row_term_keys, counts = np.unique(row_term_keys, return_counts=True)
        row_offsets = np.searchsorted(
            row_term_keys, np.arange(len(batch) + 1) << 32
        ).astype(np.int32)
        yield (
            batch.drop_columns(["text"])
            .append_column("length", pa.array(np.diff(word_offsets)))
            .append_column(
                "term",
                pa.ListArray.from_arrays(
                    row_offsets, terms.take(row_term_keys % (1 << 32))
                ),
            )
            .append_column("count", pa.ListArray.from_arrays(row_offsets, counts))
            .filter(np.diff(row_offsets) > 0)
        )


def _rebatch_by_postings(
    batches: Iterable[pa.RecordBatch], target_postings: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables, ending each at the row that brings it to `target_postings`."""
    buffer, remaining = [], target_postings
    for batch in batches:
        while len(batch):
            sizes = (
                pc.list_value_length(batch["term"]).to_numpy() + _POSTINGS_PER_DOCUMENT
            )
            n_rows = int(np.searchsorted(np.cumsum(sizes), remaining)) + 1
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining = remaining - int(sizes[:n_rows].sum())
            if remaining <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], target_postings
    if buffer:
        yield pa.Table.from_batches(buffer)
