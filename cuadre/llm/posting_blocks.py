"""A single shard of a lexical index, with posting lists split into blocks of similar documents.

A block's summary is the element-wise maximum of its document vectors, so its inner product with a
query is an upper bound on each document's score (Bruch et al. 2024). No lossy pruning or
quantization is applied here, so search is exact.

Term ids are assigned in descending order of frequency. A document only needs to be retrieved
through the rarest term it shares with the query, so a summary omits terms that are rarer than its
posting list's term.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cuadre.llm.batches import sizes_to_offsets, concat_ranges, slice_by_size
from cuadre.llm.packing import compress, decompress

# A sparse matrix is a sorted array of cells, each packing (row, term, value) into one integer.
TERM_BITS, VALUE_BITS = 23, 20
_ROW_SHIFT = TERM_BITS + VALUE_BITS
# A shard's row count is bounded by its size in postings, and row ids must fit in a cell's high bits.
_MAX_POSTINGS = 1 << (63 - _ROW_SHIFT)
_SKETCH_WIDTH = 128
_CELLS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class BlockingConfig:
    """Index layout settings. These affect performance but never the results.

    A shard holds about `shard_postings` postings, and a posting list has one block per `block_size`
    documents. A document that would contribute more than `summary_terms` terms to a summary gets
    its own block, with its vector as the summary. This keeps index size linear in document length.
    """

    shard_postings: int = 400_000
    block_size: int = 16
    summary_terms: int = 128

    def __post_init__(self) -> None:
        if not 1 <= self.shard_postings <= _MAX_POSTINGS or self.block_size < 1:
            raise ValueError(
                f"a shard takes 1 to {_MAX_POSTINGS} postings, a block at least one"
            )


class TopKDocuments:
    """Tracks the top-k documents for one query within a task."""

    def __init__(self, count: int) -> None:
        self._count = count
        self.doc_ids = self.scores = np.empty(0, np.int64)
        self.offered = 0

    @property
    def floor(self) -> int:
        """The minimum score needed to enter the top k. Inclusive, since ties are broken by id."""
        return int(self.scores[-1]) if len(self.scores) == self._count else 1

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate documents into the current top k."""
        self.offered += len(doc_ids)
        meets_threshold = scores >= self.floor
        doc_ids = np.concatenate([self.doc_ids, doc_ids[meets_threshold]])
        scores = np.concatenate([self.scores, scores[meets_threshold]])
        top_idx = np.lexsort((doc_ids, -scores))[: self._count]
        self.doc_ids, self.scores = doc_ids[top_idx], scores[top_idx]


@dataclass(frozen=True)
class Shard:
    """An inverted index over a subset of the documents.

    The first rows of `cells` are document vectors, and the rest are summaries of multi-document
    blocks. Each row represents a block whose documents start at `member_bounds[row]` in `members`.
    The block rows of a term's posting list start at `list_bounds[term]` in `blocks`.
    """

    doc_ids: np.ndarray
    cells: np.ndarray
    members: np.ndarray
    member_bounds: np.ndarray
    blocks: np.ndarray
    list_bounds: np.ndarray

    def search(
        self, terms: np.ndarray, weights: np.ndarray, top_k: TopKDocuments
    ) -> None:
        """Update `top_k` with documents from each block whose upper bound meets its score threshold.

        Blocks are visited in descending order of upper bound to raise the threshold early.
        """
        block_idx = concat_ranges(self.list_bounds[terms], self.list_bounds[terms + 1])
        blocks = _deduplicate_sorted(self.blocks[block_idx])
        upper_bounds = self._products(blocks, terms, weights)
        pending = np.argsort(-upper_bounds)
        batch_size = 16
        is_unscored = np.ones(len(self.doc_ids), bool)
        while len(pending := pending[upper_bounds[pending] >= top_k.floor]):
            batch = blocks[pending[:batch_size]]
            pending = pending[batch_size:]
            batch_size = batch_size * 4
            member_idx = concat_ranges(
                self.member_bounds[batch], self.member_bounds[batch + 1]
            )
            doc_idx = self.members[member_idx]
            doc_idx = _deduplicate_sorted(doc_idx[is_unscored[doc_idx]])
            is_unscored[doc_idx] = False
            top_k.offer(self.doc_ids[doc_idx], self._products(doc_idx, terms, weights))

    def _products(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the inner product of each row with the query."""
        products = np.zeros(len(rows), np.int64)
        chunk_size = _CELLS_PER_CHUNK // (len(terms) + 1) + 1
        for start in range(0, len(rows), chunk_size):
            lookup_keys = (
                rows[start : start + chunk_size, None] << _ROW_SHIFT
                | terms << VALUE_BITS
            )
            values = (
                self.cells.take(np.searchsorted(self.cells, lookup_keys), mode="clip")
                ^ lookup_keys
            )
            products[start : start + chunk_size] = (
                np.where(values >> VALUE_BITS, 0, values) @ weights
            )
        return products

    def to_row(self) -> pa.RecordBatch:
        """Serialize the shard as a single row matching `SHARD_SCHEMA`."""
        return pa.record_batch(
            {name: [compress(array)] for name, array in vars(self).items()}
        )

    @classmethod
    def from_rows(cls, batch: pa.RecordBatch) -> Iterator["Shard"]:
        """Lazily deserialize shards from rows written by `to_row`."""
        for row in zip(*(batch[field.name] for field in fields(cls))):
            yield cls(*(decompress(value.as_py(), np.int64) for value in row))


SHARD_SCHEMA = ", ".join(f"{field.name} binary" for field in fields(Shard))


def build_shard(
    doc_ids: np.ndarray,
    doc_idx: np.ndarray,
    terms: np.ndarray,
    values: np.ndarray,
    config: BlockingConfig,
) -> Shard:
    """Build a shard from postings, given as parallel arrays of index into `doc_ids`, term and value."""
    vectors = np.sort(doc_idx << _ROW_SHIFT | terms << VALUE_BITS | values)
    doc_idx = vectors >> _ROW_SHIFT
    terms = vectors >> VALUE_BITS & (1 << TERM_BITS) - 1
    doc_starts = np.searchsorted(doc_idx, np.arange(len(doc_ids)))[doc_idx]
    fits_summary = np.arange(len(vectors)) - doc_starts < config.summary_terms
    sketches = _compute_sketches(doc_idx, terms, vectors & (1 << VALUE_BITS) - 1)
    centres = _cluster_postings(
        doc_idx, terms, np.flatnonzero(fits_summary), sketches, config.block_size
    )

    block_sizes = np.bincount(centres, minlength=len(vectors))
    is_multi_doc = block_sizes > 1
    rows = np.where(is_multi_doc, len(doc_ids) + np.cumsum(is_multi_doc) - 1, doc_idx)
    postings = np.flatnonzero(is_multi_doc[centres])
    postings = postings[np.argsort(centres[postings], kind="stable")]
    summaries = _compute_block_summaries(
        vectors, doc_starts[postings], postings + 1, rows[centres[postings]]
    )
    block_centres = np.flatnonzero(block_sizes)
    block_centres = block_centres[np.argsort(terms[block_centres], kind="stable")]
    return Shard(
        doc_ids=doc_ids,
        cells=np.concatenate([vectors, *summaries]),
        members=np.concatenate([np.arange(len(doc_ids)), doc_idx[postings]]),
        member_bounds=sizes_to_offsets(
            np.concatenate([np.ones_like(doc_ids), block_sizes[is_multi_doc]])
        ),
        blocks=rows[block_centres],
        list_bounds=sizes_to_offsets(np.bincount(terms[block_centres])),
    )


def _compute_sketches(
    doc_idx: np.ndarray, terms: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute unit-length sketches whose inner products approximate document cosine similarity."""
    signs = 1 - 2 * (np.bitwise_count(terms // _SKETCH_WIDTH) & 1).astype(np.int64)
    buckets = doc_idx * _SKETCH_WIDTH + terms % _SKETCH_WIDTH
    sums = np.bincount(buckets, signs * values, (doc_idx[-1] + 1) * _SKETCH_WIDTH)
    sums = sums.reshape(-1, _SKETCH_WIDTH)
    return (sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1)).astype(
        np.float32
    )


def _cluster_postings(
    doc_idx: np.ndarray,
    terms: np.ndarray,
    postings: np.ndarray,
    sketches: np.ndarray,
    block_size: int,
) -> np.ndarray:
    """Return the index of each posting's cluster centre. Those not in `postings` map to themselves.

    Every `block_size`-th document in a posting list is a centre, and the rest are assigned to the
    most similar centre.
    """
    centres = np.arange(len(doc_idx))
    postings = postings[np.argsort(terms[postings], kind="stable")]
    list_lengths = np.bincount(terms[postings])
    offsets = sizes_to_offsets(list_lengths)
    centres[postings] = postings[np.repeat(offsets[:-1], list_lengths)]
    for term in np.flatnonzero(list_lengths > block_size):
        posting_list = postings[offsets[term] : offsets[term + 1]]
        points = sketches[doc_idx[posting_list]]
        centres[posting_list] = posting_list[::block_size][
            np.argmax(points @ points[::block_size].T, axis=1)
        ]
    return centres


def _compute_block_summaries(
    vectors: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the per-term maximum over each row's cell ranges. `rows` must be sorted ascending."""
    block_offsets = np.append(np.flatnonzero(np.diff(rows, prepend=-1)), len(rows))
    cell_counts = np.diff(sizes_to_offsets(ends - starts)[block_offsets])
    chunk_offsets = [
        0,
        *(blocks.stop for blocks in slice_by_size(cell_counts, _CELLS_PER_CHUNK)),
    ]
    for chunk in (slice(*pair) for pair in pairwise(block_offsets[chunk_offsets])):
        cells = (
            vectors[concat_ranges(starts[chunk], ends[chunk])] & (1 << _ROW_SHIFT) - 1
        )
        cells |= np.repeat(rows[chunk] << _ROW_SHIFT, ends[chunk] - starts[chunk])
        cells.sort()
        yield cells[np.diff(cells >> VALUE_BITS, append=-1) != 0]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]
