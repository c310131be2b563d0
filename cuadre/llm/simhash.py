"""Near-duplicate detection with SimHash, using a self-join on a binary trie of all fingerprints.

Each trie node is a bit prefix. The join traverses pairs of nodes and prunes a pair once the Hamming
distance between its prefixes exceeds the limit. The top levels are traversed with Spark joins until
both nodes of a pair are small; a single task then traverses their two subtrees. Dense regions are
split at deeper levels, and each fingerprint is inserted once, however many documents share it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from cuadre.llm.batches import make_text_udf
from cuadre.operators.graphs import connected_components
from cuadre.operators.joins import semi_join, skew_join, union_all
from cuadre.operators.lineage import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SUBTREE_SIZE = 16_384

_SEED = 42
_LEVELS_PER_JOIN = 4
_HASHES_PER_CHUNK = 65_536
_LINKS_PER_TASK = 1_000_000


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text's word shingles, including repeats, as a signed long.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes. A text with fewer than `shingle_words` words is
    treated as a single shingle; a null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_simhash(text_bytes, shingle_words) for text_bytes in encoded], pa.int64()
        )

    return make_text_udf(fingerprint_batch, "long")(text)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Return each fingerprint pair `(a, b)` with Hamming distance 1 to `max_distance`, once.

    `fingerprints` must have distinct values in its `fingerprint` column and is read several times.
    `subtree_size` caps the size of the subtrees a task traverses and does not affect the result.
    """
    root = fingerprints.sparkSession.range(1, numPartitions=1)
    pairs = root.select(
        root.id.alias("a"), root.id.alias("b"), lit(0).alias("distance")
    )
    subtree_pairs = []
    for depth in range(_LEVELS_PER_JOIN, 65, _LEVELS_PER_JOIN):
        node = shiftrightunsigned("fingerprint", 64 - depth).alias("node")
        members = fingerprints.select(node, "fingerprint")
        candidates = stage(
            _expand_node_pairs(pairs, members.groupBy("node").count(), max_distance)
        )
        is_small = col("larger_count") <= subtree_size
        subtree_pairs.append(
            _with_subtrees(candidates.filter(is_small), members, depth)
        )
        pairs = candidates.filter(~is_small)
        if pairs.isEmpty():
            break
        fingerprints = stage(
            semi_join(members, _explode_pair_nodes(pairs), "node").select("fingerprint")
        )
    traverse = partial(_traverse_subtree_batches, max_distance=max_distance)
    return union_all(subtree_pairs).mapInArrow(traverse, "a long, b long")


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Expand each node pair into the descendant pairs that are within `max_distance`."""
    for side in "ab":
        children = nodes.select(
            shiftrightunsigned("node", _LEVELS_PER_JOIN).alias(side),
            struct("node", "count").alias(f"below_{side}"),
        )
        pairs = pairs.join(children, side)
    a = col("below_a.node")
    b = col("below_b.node")
    added_distance = bit_count(a.bitwiseXOR(b).bitwiseAND(2**_LEVELS_PER_JOIN - 1))
    return (
        pairs.filter((col("a") != col("b")) | (a <= b))
        .select(
            a.alias("a"),
            b.alias("b"),
            (col("distance") + added_distance).alias("distance"),
            greatest("below_a.count", "below_b.count").alias("larger_count"),
        )
        .filter(col("distance") <= max_distance)
    )


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("a", "b")).alias("node"))


def _with_subtrees(pairs: DataFrame, members: DataFrame, depth: int) -> DataFrame:
    """Join each pair of small nodes to the sorted fingerprints in their two subtrees."""
    subtrees = (
        semi_join(members, _explode_pair_nodes(pairs), "node")
        .groupBy("node")
        .agg(sort_array(collect_list("fingerprint")))
    )
    for side in "ab":
        pairs = pairs.join(subtrees.toDF(side, f"under_{side}").hint("merge"), side)
    return pairs.select("under_a", "under_b", "distance", lit(depth).alias("depth"))


def _traverse_subtree_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for subtree_a, subtree_b, distance, depth in zip(*batch.columns):
            left, right = (
                subtree.values.to_numpy().view(np.uint64)
                for subtree in (subtree_a, subtree_b)
            )
            for a, b in _traverse_subtree_pair(
                left, right, depth.as_py(), distance.as_py(), max_distance
            ):
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})


def _traverse_subtree_pair(
    left: np.ndarray, right: np.ndarray, depth: int, distance: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two subtrees in lockstep, bit by bit, and yield leaf pairs within `max_distance`.

    A node is an index range in its sorted array. `pairs` has one column per active node pair: the
    two ranges and their prefix Hamming distance. A distance of 0 means both are the same node.
    """
    pairs = np.array([[0], [len(left)], [0], [len(right)], [distance]], np.int32)
    for bit in range(63 - depth, -2, -1):
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = left[pairs[0, is_leaf_pair]]
        b = right[pairs[2, is_leaf_pair]]
        is_match = (a != b) & (np.bitwise_count(a ^ b) <= max_distance)
        if is_match.any():
            yield a[is_match], b[is_match]
        if is_leaf_pair.all():
            return
        a_start, a_end, b_start, b_end, prefix_distance = pairs[:, ~is_leaf_pair]
        a_bounds = a_start, _find_bit_split(left, a_start, a_end, bit), a_end
        b_bounds = b_start, _find_bit_split(right, b_start, b_end, bit), b_end
        children = []
        for i, j in product((0, 1), repeat=2):
            child = [
                *a_bounds[i : i + 2],
                *b_bounds[j : j + 2],
                prefix_distance + (i != j),
            ]
            active = (
                (child[0] < child[1])
                & (child[2] < child[3])
                & (child[4] <= max_distance)
            )
            active = np.flatnonzero(active & (prefix_distance > 0) if i > j else active)
            children.append(np.stack([row[active] for row in child]))
        pairs = np.hstack(children)


def _find_bit_split(
    values: np.ndarray, start: np.ndarray, end: np.ndarray, bit: int
) -> np.ndarray:
    """Return the index that splits each node's range into its 0-bit and 1-bit children."""
    zeros_before = np.zeros(len(values) + 1, np.int32)
    np.cumsum(values & np.uint64(1 << bit) == 0, out=zeros_before[1:])
    return start + zeros_before[end] - zeros_before[start]


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for every row of `docs(doc_id, text)`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest doc_id in the connected component. Null and blank texts share
    fingerprint 0. Duplicate rows are preserved. A row with a null id is connected like any other;
    `component_id` is null only if every id in the component is null. Other columns are ignored,
    and an empty input produces an empty result.
    """
    fingerprints = stage(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    groups = _with_component_min(
        fingerprints, col("doc_id"), max_distance, subtree_size
    )
    return groups.select("doc_id", "fingerprint", col("lowest").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `group_near_duplicates`.

    The row with the smallest doc_id is kept, with nulls sorted last. Ties are broken by a hash of
    the text; among rows with the same id and text, an arbitrary one is kept.
    """
    row_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    fingerprints = stage(
        docs.select(
            row_key.alias("row"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
        .groupBy("row", "fingerprint")
        .count()
    )
    groups = _with_component_min(fingerprints, col("row"), max_distance, subtree_size)
    # Join only on dropped or repeated keys: if they are few enough to broadcast, no text is shuffled.
    duplicate_keys = stage(
        groups.select(
            "row", "count", (col("row") == col("lowest")).alias("stays")
        ).filter(~col("stays") | (col("count") > 1))
    )
    keyed_docs = docs.select(row_key.alias("row"), struct("*").alias("doc"))
    deduplicated = keyed_docs.join(duplicate_keys, "row", "left_anti")
    repeated_keys = duplicate_keys.filter("stays")
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(repeated_keys, "row", "left_semi").dropDuplicates(["row"])
        )
    return deduplicated.select("doc.*")


def _with_component_min(
    fingerprints: DataFrame, sort_key: Column, max_distance: int, subtree_size: int
) -> DataFrame:
    """Add a `lowest` column with the minimum `sort_key` in each row's connected component."""
    nodes = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    )
    edges = find_similar_fingerprints(
        nodes.select("fingerprint"), max_distance, subtree_size
    )
    roots = connected_components(_contract_to_stars(edges)).withColumnRenamed(
        "node", "fingerprint"
    )
    nodes_with_root = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    min_by_root = nodes_with_root.groupBy("root").agg(F.min("rank").alias("lowest"))
    min_by_fingerprint = skew_join(nodes_with_root, min_by_root, "root").select(
        "fingerprint", "lowest"
    )
    return skew_join(fingerprints, min_by_fingerprint, "fingerprint")


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract the graph to fewer edges and shorter paths, preserving components, to save joins.

    Each task replaces a bounded chunk of edges with one edge from each node to the smallest node
    it is connected to within that chunk.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer = []
        for batch in batches:
            edge_buffer.append(np.stack([batch["a"], batch["b"]], axis=1))
            if sum(map(len, edge_buffer)) >= _LINKS_PER_TASK:
                yield _build_star_edges(np.concatenate(edge_buffer))
                edge_buffer = []
        if edge_buffer:
            yield _build_star_edges(np.concatenate(edge_buffer))

    edges = stage(edges)
    n_partitions = 1 + edges.count() // _LINKS_PER_TASK
    return edges.coalesce(n_partitions).mapInArrow(contract_partition, edges.schema)


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while np.ptp(endpoint_roots := parents[endpoints], axis=1).any():
        np.minimum.at(parents, endpoint_roots.max(axis=1), endpoint_roots.min(axis=1))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return pa.record_batch({"a": nodes, "b": nodes[parents]})
