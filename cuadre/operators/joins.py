"""Many-to-one joins that let adaptive query execution (AQE) split hot keys across tasks."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

JoinKeys = str | Sequence[str]


def skew_join(
    df: DataFrame, table: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a `table` with few rows per key.

    Spark splits a skewed join only when both sides come directly from a shuffle. A table that was
    just grouped by the join key needs no further shuffle, so the hot key would silently end up in
    one task. `greatest(key, key)` equals the key but hides that partitioning from the planner. The
    small extra shuffle also gives Spark the table's actual size, so it is broadcast only if it fits.
    """
    keys = _as_list(on)
    return df.join(
        table.withColumns({key: greatest(key, key) for key in keys}), keys, how
    )


def semi_join(
    df: DataFrame, keys_df: DataFrame, on: JoinKeys, skewed: bool = True
) -> DataFrame:
    """Return the rows of `df` whose key is in `keys_df`. Both sides may have duplicate keys.

    If `df` has few rows per key, pass `skewed=False` to save a shuffle. The same applies to
    `anti_join` and `with_match_flag`.
    """
    return _join(df, keys_df.select(_as_list(on)).distinct(), on, "left_semi", skewed)


def anti_join(
    df: DataFrame, keys_df: DataFrame, on: JoinKeys, skewed: bool = True
) -> DataFrame:
    """Return the rows of `df` whose key is not in `keys_df`. Rows with a null key are kept."""
    return _join(df, keys_df.select(_as_list(on)).distinct(), on, "left_anti", skewed)


def with_match_flag(
    df: DataFrame, keys_df: DataFrame, on: JoinKeys, flag_col: str, skewed: bool = True
) -> DataFrame:
    """Add a non-null boolean column `flag_col` indicating whether the row's key is in `keys_df`."""
    lookup = keys_df.select(_as_list(on)).distinct().withColumn(flag_col, lit(True))
    return _join(df, lookup, on, "left", skewed).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _join(
    df: DataFrame, table: DataFrame, on: JoinKeys, how: str, skewed: bool
) -> DataFrame:
    return (
        skew_join(df, table, on, how) if skewed else df.join(table, _as_list(on), how)
    )


def _as_list(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
