"""Nearest-neighbour search over randomly rotated one-bit codes in coarse cells (see `cells`).

The index is stored sorted by cell and is never reshuffled: queries are broadcast to it in blocks
of bounded size. Each query scans only the codes in its nearest cells, and computes an exact
distance only when a code's error bound cannot rule the vector out of the top k. The number of
cells to probe depends on the data, so it is calibrated on a sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, lit, pmod, size, xxhash64

from cuadre.llm.batches import split_buffer, get_text_buffer
from cuadre.llm.cells import (
    CoarseQuantizer,
    QuantizedVectors,
    fit_centroids,
    nth_nearest_centroid,
)
from cuadre.operators.joins import union_all
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import batch_number, top_per_group, with_running_total

_VALUES_PER_BATCH = 1 << 20
_SAMPLES_PER_CELL = 32
# Approximate number of queries sampled to calibrate how many cells to probe.
_CALIBRATION_QUERIES = 200
_ALL_CELLS = 2**31
_CANDIDATE_DTYPE = np.dtype(
    [("query", "i8"), ("vec_id", "i8"), ("cell", "i8"), ("distance", "f8")]
)


@dataclass(frozen=True)
class QuantizedIndex:
    """An index with one row per vector: `vec_id, embedding, length, cell, code, radius, alignment`."""

    rows: DataFrame
    cells: CoarseQuantizer


def prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Return `(vec_id, embedding, length)` for valid vectors, deduplicated by id.

    Drops rows with a null id, and vectors that are null, empty, all zero or contain a null or
    non-finite component. For duplicate ids, the lexicographically smallest vector is kept.
    """
    deduped_df = (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    return deduped_df.withColumn("length", size("embedding"))


def build_index(
    vectors: DataFrame, min_bits: int = 256, seed: int = 7, sample_values: int = 1 << 22
) -> QuantizedIndex:
    """Build a quantized index from the valid `(vec_id, embedding)` rows, ignoring other columns.

    Centroids are fitted on a sample of about `sample_values` vector components. The number of
    cells is about the square root of the number of vectors, limited by the sample size. Codes use
    one bit per dimension, with a minimum of `min_bits`: low-dimensional vectors are rotated into
    more dimensions, which tightens the error bound.
    """
    sample, fraction = _sample_vectors(
        _filter_valid_vectors(vectors), size("embedding"), sample_values
    )
    centroids = {}
    for _, points in _group_by_dimension(sample):
        num_cells = min(
            math.sqrt(len(points) / fraction), len(points) / _SAMPLES_PER_CELL
        )
        centroids[points.shape[1]] = fit_centroids(points, math.ceil(num_cells))
    quantizer = CoarseQuantizer(centroids, min_bits, seed)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, points in (
            group for batch in batches for group in _group_by_dimension(batch)
        ):
            cell_ids, (bits, *scalars) = quantizer.encode(points)
            codes = split_buffer(bits.ravel(), np.arange(len(rows) + 1) * bits.shape[1])
            names = [*rows.column_names, "cell", "code", "radius", "alignment"]
            yield pa.record_batch([*rows.columns, cell_ids, codes, *scalars], names)

    valid_df = prepare_vectors(vectors)
    sort_cols = ["length", "cell", "vec_id"]
    schema = f"{valid_df.schema.toDDL()}, cell long, code binary, radius double, alignment double"
    encoded_df = valid_df.mapInArrow(encode_batches, schema).repartitionByRange(
        *sort_cols
    )
    return QuantizedIndex(stage(encoded_df.sortWithinPartitions(*sort_cols)), quantizer)


def find_nearest_neighbours(
    index: QuantizedIndex,
    queries: DataFrame,
    count: int = 10,
    recall: float = 0.99,
    confidence: float = 3.0,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, distance)` for each valid query's `count` nearest vectors.

    Distances are exact Euclidean distances in double precision, with ties broken by the smaller
    vec_id. Candidates are all vectors of the query's dimension, excluding the one with the query's
    own id. If there are fewer than `count`, all are returned. The result is empty if there are no
    queries or no vectors.

    `calibrate_num_probes` chooses how many cells to probe to reach `recall`. Within those cells, a
    true neighbour is missed only if its distance estimate is off by more than `confidence` standard
    deviations. Each block of about `block_values` query components requires one scan of the index.
    """
    queries = stage(prepare_vectors(queries))
    num_probes = calibrate_num_probes(index, queries, count, recall, confidence)

    def search_in_blocks(query_df: DataFrame, num_probes: int) -> DataFrame:
        cumulative_df = with_running_total(
            query_df, [], ["vec_id"], col("length"), "block"
        )
        blocks_df = stage(
            cumulative_df.withColumn("block", batch_number("block", block_values))
        )
        num_blocks = blocks_df.agg(F.max("block")).first()[0] or 1
        tables = (
            blocks_df.filter(col("block") == n).toArrow()
            for n in range(1, num_blocks + 1)
        )
        return union_all(
            stage(_search_query_block(index, t, num_probes, count, confidence))
            for t in tables
        )

    results_df = search_in_blocks(queries, num_probes)
    # Fall back to probing all cells for queries with fewer than `count` results.
    complete_ids = results_df.filter(col("rank") == count).select("query_id")
    retry_df = stage(queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti"))
    if not retry_df.isEmpty():
        results_df = results_df.join(complete_ids, "query_id", "left_semi").union(
            search_in_blocks(retry_df, _ALL_CELLS)
        )
    return results_df.select("query_id", "rank", "vec_id", "distance")


def calibrate_num_probes(
    index: QuantizedIndex,
    queries: DataFrame,
    count: int,
    recall: float,
    confidence: float = 3.0,
) -> int:
    """Estimate how many of its nearest cells a query must probe to reach the target `recall`.

    The estimate comes from searching all cells of the index with a bounded sample of the queries.
    """
    sample, _ = _sample_vectors(
        _filter_valid_vectors(queries), lit(1), _CALIBRATION_QUERIES
    )
    queries_by_id = dict(
        zip(sample["vec_id"].to_pylist(), sample["embedding"].to_pylist())
    )
    cell_ranks = []
    for row in _search_query_block(
        index, sample, _ALL_CELLS, count, confidence
    ).collect():
        query = queries_by_id[row.query_id]
        sq_distances = np.square(index.cells.centres_of(len(query)) - query).sum(axis=1)
        cell_ranks.append(1 + np.count_nonzero(sq_distances < sq_distances[row.cell]))
    return (
        int(np.quantile(cell_ranks, recall, method="higher"))
        if cell_ranks
        else _ALL_CELLS
    )


def _search_query_block(
    index: QuantizedIndex,
    queries: pa.Table,
    num_probes: int,
    count: int,
    confidence: float,
) -> DataFrame:
    """Return `(query_id, vec_id, cell, distance, rank)` for one block of queries."""
    quantizer, queries_by_dim = index.cells, {}
    for rows, points in _group_by_dimension(queries):
        centroids = quantizer.centres_of(points.shape[1])
        sq_radii = np.square(
            points - centroids[nth_nearest_centroid(points, centroids, num_probes)]
        ).sum(axis=1)
        queries_by_dim[points.shape[1]] = (
            np.array(rows["vec_id"]),
            points,
            sq_radii * (1 + 1e-9),
        )
    queries_bc = index.rows.sparkSession.sparkContext.broadcast(queries_by_dim)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searchers = {
            dim: _TopKSearcher(*query_data, count)
            for dim, query_data in queries_bc.value.items()
        }
        for dim, cell, rows in (
            run for batch in batches for run in _split_by_cell(batch)
        ):
            if dim in searchers:
                searchers[dim].probe(quantizer, cell, rows, confidence)
        yield from (searcher.results() for searcher in searchers.values())

    candidates_df = index.rows.mapInArrow(
        search_partition, "query_id long, vec_id long, cell long, distance double"
    )
    return top_per_group(
        candidates_df, ["query_id"], ["distance", "vec_id"], count, "rank"
    )


class _TopKSearcher:
    """Tracks the top-k nearest vectors within a task for queries of the same dimension.

    Each query probes the cells whose centroid is within its probe radius, given as a squared distance.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        points: np.ndarray,
        sq_radii: np.ndarray,
        count: int,
    ):
        self._ids = query_ids
        self._points = points
        self._horizons = sq_radii
        self._best = np.zeros((len(query_ids), count), _CANDIDATE_DTYPE)
        self._best["query"], self._best["distance"] = -1, np.inf

    def probe(
        self,
        quantizer: CoarseQuantizer,
        cell: int,
        rows: pa.RecordBatch,
        confidence: float,
    ) -> None:
        """Search a batch of rows from one cell for each query whose probe radius covers that cell."""
        residuals = self._points - quantizer.centres_of(self._points.shape[1])[cell]
        active_queries = np.flatnonzero(
            ~(np.square(residuals).sum(axis=1) > self._horizons)
        )
        bits = np.frombuffer(get_text_buffer(rows["code"])[0], np.uint8).reshape(
            len(rows), -1
        )
        codes = QuantizedVectors(
            bits, rows["radius"].to_numpy(), rows["alignment"].to_numpy()
        )
        for chunk in np.array_split(
            active_queries, len(active_queries) * len(rows) // _VALUES_PER_BATCH + 1
        ):
            lower_bounds = quantizer.lower_bounds(residuals[chunk], codes, confidence)
            # Score the lowest bounds first to tighten the cutoff. These may include the query's own row.
            kth = min(self._best.shape[1], len(rows) - 1)
            first_pass_mask = (
                lower_bounds <= np.partition(lower_bounds, kth, axis=1)[:, [kth]]
            )
            for mask in (first_pass_mask, ~first_pass_mask):
                sq_cutoff = self._best["distance"][chunk, -1:] ** 2
                query_idx, row_idx = np.nonzero(mask & ~(lower_bounds > sq_cutoff))
                self._measure(chunk[query_idx], row_idx, rows, cell)

    def _measure(
        self,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
        rows: pa.RecordBatch,
        cell: int,
    ):
        vec_ids = rows["vec_id"].to_numpy()
        vectors = _to_matrix(rows["embedding"])
        non_self_pairs = np.flatnonzero(vec_ids[row_idx] != self._ids[query_idx])
        for chunk in np.array_split(
            non_self_pairs,
            len(non_self_pairs) * vectors.shape[1] // _VALUES_PER_BATCH + 1,
        ):
            candidates = np.empty(len(chunk), _CANDIDATE_DTYPE)
            candidates["query"], candidates["vec_id"], candidates["cell"] = (
                query_idx[chunk],
                vec_ids[row_idx[chunk]],
                cell,
            )
            diffs = vectors[row_idx[chunk]] - self._points[query_idx[chunk]]
            candidates["distance"] = np.sqrt(np.square(diffs).sum(axis=1))
            self._keep_nearest(candidates)

    def _keep_nearest(self, candidates: np.ndarray) -> None:
        current_best = self._best[np.unique(candidates["query"])].ravel()
        candidates = np.concatenate(
            [current_best[current_best["query"] >= 0], candidates]
        )
        candidates = candidates[
            np.lexsort(
                (candidates["vec_id"], candidates["distance"], candidates["query"])
            )
        ]
        ranks = np.arange(len(candidates)) - np.searchsorted(
            candidates["query"], candidates["query"]
        )
        in_top_k = ranks < self._best.shape[1]
        self._best[candidates["query"][in_top_k], ranks[in_top_k]] = candidates[
            in_top_k
        ]

    def results(self) -> pa.RecordBatch:
        top_k = self._best[self._best["query"] >= 0]
        columns = {
            name: np.ascontiguousarray(top_k[name])
            for name in _CANDIDATE_DTYPE.names[1:]
        }
        return pa.record_batch({"query_id": self._ids[top_k["query"]]} | columns)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _sample_vectors(
    vectors: DataFrame, row_size: Column, target_size: int
) -> tuple[pa.Table, float]:
    """Return a hash-ordered sample totalling about `target_size`, and the sampling fraction."""
    total_size = vectors.agg(F.sum(row_size)).first()[0] or 1
    id_hash = xxhash64("vec_id")
    sample_df = vectors.withColumn("draw", id_hash).filter(
        pmod(id_hash, lit(total_size)) < target_size
    )
    return sample_df.toArrow().sort_by("draw"), min(target_size / total_size, 1)


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the rows and their embedding matrix for each distinct vector dimension."""
    dims = pc.list_value_length(rows["embedding"])
    for dim in dims.unique():
        group = rows.filter(pc.equal(dims, dim))
        yield group, _to_matrix(group["embedding"])


def _split_by_cell(batch: pa.RecordBatch) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    dims = batch["length"].to_numpy()
    cell_ids = batch["cell"].to_numpy()
    starts = np.flatnonzero(np.diff(dims, prepend=-1) | np.diff(cell_ids, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield dims[start], cell_ids[start], batch[start:end]


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(embeddings).cast(pa.float64()).to_numpy()
    return values.reshape(len(embeddings), -1)
