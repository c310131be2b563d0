"""Helpers for comparing a DataFrame with SQL or brute-force reference results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cuadre.sources.schemas import SOURCE_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the source tables registered as views."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the query, ignoring row order. Return the row count."""
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(result.toArrow().to_pylist(), expected.to_pylist())
    return expected.num_rows


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that two collections contain the same rows, including duplicates, in any order."""
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, (
        f"{len(extra)} unexpected, such as {sorted(extra, key=repr)[:3]};"
        f" {len(missing)} missing, such as {sorted(missing, key=repr)[:3]}"
    )


def brute_force_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node id in its connected component, using label propagation."""
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def _to_multiset(rows: DataFrame | list) -> Counter:
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value
