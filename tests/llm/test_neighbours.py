"""Test nearest-neighbour search over binary-quantized vectors against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from cuadre.llm.cells import CoarseQuantizer
from cuadre.llm.neighbours import (
    build_index,
    calibrate_num_probes,
    find_nearest_neighbours,
)
from cuadre.llm.queries import nearest_embeddings
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors, is_query, k=10):
    ids = np.array([row.vec_id for row in vectors])
    points = np.array([row.embedding for row in vectors], np.float64)
    rows = []
    for query_id, query in zip(ids.tolist(), points):
        if is_query(query_id):
            distances = np.sqrt(((points - query) ** 2).sum(axis=1))
            top_k = [n for n in np.lexsort((ids, distances)) if ids[n] != query_id][:k]
            rows += [
                (query_id, rank, int(ids[n]), float(distances[n]))
                for rank, n in enumerate(top_k, 1)
            ]
    return rows


def recall(actual, expected):
    distances = {(row[0], row[2]): row[3] for row in actual}
    hits = [row for row in expected if (row[0], row[2]) in distances]
    assert [distances[row[0], row[2]] for row in hits] == pytest.approx(
        [row[3] for row in hits], 1e-12
    )
    return len(hits) / len(expected)


def test_recall_on_sample(spark, sample_dir):
    vectors = spark.read.parquet(f"{sample_dir}/embeddings.parquet").collect()
    actual = nearest_embeddings(spark, sample_dir)
    assert actual.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        recall(
            actual.collect(), brute_force_neighbours(vectors, lambda i: i % 100 == 0)
        )
        >= 0.98
    )


def test_recall_across_blocks_with_clusters_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    points = 4 * rng.normal(size=(6, 24))[rng.integers(6, size=3000)] + 50
    points += rng.normal(size=points.shape) * rng.uniform(0.2, 3, size=(3000, 1))
    points[::3] = points[0]
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    queries = vectors.filter("vec_id % 50 = 0")
    actual = find_nearest_neighbours(build_index(vectors), queries, block_values=600)
    assert (
        recall(
            actual.collect(),
            brute_force_neighbours(vectors.collect(), lambda i: i % 50 == 0),
        )
        >= 0.99
    )


def test_search_cost_is_subquadratic_on_clustered_vectors(spark):
    estimated_costs = []
    for size in (4000, 20_000):
        rng = np.random.default_rng(3)
        points = rng.normal(size=(size, 4)) @ rng.normal(size=(4, 24))
        table = pa.table({"vec_id": np.arange(size), "embedding": list(points)})
        vectors = spark.createDataFrame(table)
        index = build_index(vectors)
        queries = vectors.filter("vec_id % 50 = 0")
        probe_fraction = calibrate_num_probes(index, queries, 10, 0.99) / len(
            index.cells.centres[24]
        )
        estimated_costs.append(probe_fraction * size * size / 50)
    assert probe_fraction < 0.1 and estimated_costs[1] < 15 * estimated_costs[0]
    actual = find_nearest_neighbours(index, queries).collect()
    assert (
        recall(actual, brute_force_neighbours(vectors.collect(), lambda i: i % 50 == 0))
        >= 0.98
    )


def test_returns_k_neighbours_when_nearest_cells_are_too_small(spark):
    points = np.random.default_rng(4).normal(size=(300, 8))
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    actual = find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id = 0"), 150, recall=0.01
    )
    assert (
        recall(
            actual.collect(),
            brute_force_neighbours(vectors.collect(), lambda i: i == 0, 150),
        )
        > 0.99
    )


def test_lower_bounds_hold_and_prune_most_vectors():
    points = np.random.default_rng(2).normal(size=(4000, 64))
    quantizer = CoarseQuantizer({}, 256, seed=7)
    lower_bounds = quantizer.lower_bounds(
        points[:20], quantizer.encode(points)[1], confidence=3.0
    )
    squared_distances = ((points[:20, None] - points) ** 2).sum(axis=2)
    assert (lower_bounds <= squared_distances).mean() > 0.995
    assert (lower_bounds <= np.sort(squared_distances, axis=1)[:, [10]]).mean() < 0.1


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark, make_corpus):
    nan, inf = float("nan"), float("inf")
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (1, [1.0, 0.0]),
    ]
    invalid_rows = [
        (100, None),
        (200, [0.0, -0.0]),
        (300, [nan, 1.0]),
        (400, [1.0, -inf]),
        (500, []),
    ]
    invalid_rows += [(600, [1.0, None]), (None, [1.0, 0.5]), (700, [1.0, 0.0, 0.0])]
    vectors = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, SCHEMA)
    )
    actual = nearest_embeddings(spark, make_corpus(embeddings=vectors))
    assert_same_rows(actual, [(0, 1, 1, 0.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0)])


def test_empty_input_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert find_nearest_neighbours(build_index(empty_df), empty_df).collect() == []
