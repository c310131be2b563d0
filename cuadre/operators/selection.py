"""Select the k-th smallest value across sorted sequences without materializing their values.

Each sequence is split into a few runs, and only the run endpoints are looked up. Ranking the runs
by their minimum and then by their maximum gives lower and upper bounds on the result. Runs outside
the bounds are counted and pruned, and the remainder, at most a sixteenth, is split again.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from cuadre.operators.joins import skew_join, union_all
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import with_running_total

_RUNS_PER_SEQUENCE = 64

# Takes (df, index, output column name) and adds the value of each row's sequence at that index.
ValueAt = Callable[[DataFrame, Column, str], DataFrame]


def kth_smallest(
    sequences: DataFrame, group_by: Sequence[str], value_at: ValueAt
) -> DataFrame:
    """Return the exact `value` at rank `k` across all sequences in each group.

    Each row represents `size` ascending values indexed from 0, and its other columns must form a
    unique key. `k` must be constant within a group and between 1 and the group's total size.
    """
    group_by = list(group_by)
    key_cols = sequences.drop("size", "k").columns
    active = sequences.withColumns(
        {"first": lit(0), "floor": lit(None), "ceiling": lit(None)}
    )
    floor = col("floor")
    ceiling = col("ceiling")
    results = []
    while True:
        runs = stage(_split_into_runs(active, value_at))
        bounds = stage(_compute_kth_bounds(runs, group_by))
        results.append(
            bounds.filter(floor == ceiling).select(*group_by, floor.alias("value"))
        )
        if bounds.filter(floor < ceiling).isEmpty():
            return union_all(results)
        runs = skew_join(runs, bounds.filter(floor < ceiling), group_by)
        count_below = F.sum(when(col("high") <= floor, col("size")).otherwise(0))
        remaining_rank = runs.groupBy(*group_by).agg(
            (F.min("k") - count_below).alias("k")
        )
        within_bounds = (
            runs.filter((col("high") > floor) & (col("low") < ceiling))
            .groupBy(*key_cols, floor, ceiling)
            .agg(F.min("first").alias("first"), F.sum("size").alias("size"))
        )
        active = skew_join(within_bounds, remaining_rank, group_by)


def _split_into_runs(sequences: DataFrame, value_at: ValueAt) -> DataFrame:
    """Split sequences evenly into runs, with `low` and `high` clamped to the current bounds."""
    num_runs = least("size", lit(_RUNS_PER_SEQUENCE))
    run_idx = col("_run")
    start, end = (
        call_function("div", n * col("size"), num_runs) for n in (run_idx, run_idx + 1)
    )
    runs = sequences.withColumn(
        "_run", explode(sequence(lit(0), num_runs - 1))
    ).withColumns({"first": col("first") + start, "size": end - start})
    for col_name, index in [
        ("low", col("first")),
        ("high", col("first") + col("size") - 1),
    ]:
        clamped = least(greatest(col_name, "floor"), "ceiling")
        runs = value_at(runs, index, col_name).withColumn(col_name, clamped)
    return runs.drop("_run", "floor", "ceiling")


def _compute_kth_bounds(runs: DataFrame, group_by: list[str]) -> DataFrame:
    """Bound each group's k-th value using run minimums (`floor`) and maximums (`ceiling`)."""
    endpoints = (
        runs.unpivot([*group_by, "k", "size"], ["low", "high"], "end", "value")
        .groupBy(*group_by, "k", "end", "value")
        .agg(F.sum("size").alias("size"))
    )
    ranked = with_running_total(
        endpoints, [*group_by, "end"], ["value"], col("size"), "rank"
    )
    at_rank = ranked.filter(
        col("k").between(col("rank") - col("size") + 1, col("rank"))
    )
    return at_rank.groupBy(*group_by).agg(
        F.min("value").alias("floor"), F.max("value").alias("ceiling")
    )
