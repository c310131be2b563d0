"""Range partitioning of the ERP tables by id.

The ERP assigns ids sequentially and corrections affect recent records, so a change touches few
partitions, and only those are rewritten.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    expr,
    spark_partition_id,
)

ID_RANGE_COLUMN = "id_range"
# Session config key that overrides the range width for new output folders.
IDS_PER_RANGE_KEY = "spark.cuadre.idsPerRange"
# Used for folders populated by a loader, whose size is not known in advance.
DEFAULT_RANGE_WIDTH = 1_000_000

# Out-of-bounds ids are clamped to the first or last range, which caps the number of ranges.
_MAX_RANGE_INDEX = 2**16 - 1
# Up to this many contiguous id intervals get explicit predicates, so Parquet can skip row groups.
_MAX_ENUMERATED_RANGES = 64
# Rows are shuffled first if writing them would create more files than this per range and task.
_MAX_FILES = 4


def choose_range_width(snapshot_bytes: int) -> int:
    """Return a range width at which partition count and size scale equally with the data.

    This gives four million ids for 1 TB, and forty million for 100 TB.
    """
    return max(4 * math.isqrt(snapshot_bytes), 1000)


def range_index(width: int) -> Column:
    """Return the zero-based index of the range containing a row's `id`. Null ids map to 0."""
    return expr(_range_index_sql(width))


def is_clustered_by_range(df: DataFrame, width: int) -> bool:
    """Return whether each task reads few enough ranges to write its rows without a shuffle."""
    task_ranges = df.select(
        spark_partition_id().alias("task"), range_index(width).alias("number")
    )
    baseline_file_count = count_distinct("task") + count_distinct("number")
    return (
        task_ranges.distinct()
        .agg(count("*") <= baseline_file_count * _MAX_FILES)
        .first()[0]
    )


@dataclass(frozen=True)
class IdRanges:
    """A set of id ranges of the same `width`."""

    width: int
    numbers: frozenset[int]

    @classmethod
    def touched_by(cls, df: DataFrame, width: int) -> "IdRanges":
        """Return the ranges that contain at least one `id` from `df`."""
        return cls(width, frozenset(df.agg(collect_set(range_index(width))).first()[0]))

    def hold_id(self) -> Column:
        """Return a predicate for whether a row's `id` is in one of the ranges. Never null."""
        indices = sorted(self.numbers)
        starts = [index for index in indices if index - 1 not in self.numbers]
        ends = [index for index in indices if index + 1 not in self.numbers]
        if len(starts) <= _MAX_ENUMERATED_RANGES:
            return expr(" OR ".join(map(self._stretch, starts, ends)) or "false")
        in_predicate = (
            f"{_range_index_sql(self.width)} IN ({', '.join(map(str, indices))})"
        )
        return expr(f"{self._stretch(starts[0], ends[-1])} AND {in_predicate}")

    def _stretch(self, first_index: int, last_index: int) -> str:
        upper_bound = (
            "true"
            if last_index == _MAX_RANGE_INDEX
            else f"id < {(last_index + 1) * self.width}"
        )
        if first_index == 0:
            return f"(id IS NULL OR {upper_bound})"
        return (
            f"(id IS NOT NULL AND id >= {first_index * self.width} AND {upper_bound})"
        )


def _range_index_sql(width: int) -> str:
    return f"CAST(least(greatest(id DIV {width}, 0), {_MAX_RANGE_INDEX}) AS INT)"
