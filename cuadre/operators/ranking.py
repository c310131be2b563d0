"""Skew-resistant row numbering, running totals and top-N selection per group.

A window function processes each group in a single task. These operators instead range-partition
the rows evenly, compute within each partition, and add an offset from the preceding partitions.
Range boundaries are sampled, so the partitioned rows are checkpointed before anything is derived
from them.

`order_by` must define a total order within each group; otherwise ties are ranked arbitrarily.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
)

from cuadre.operators.lineage import checkpoint

Ordering = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in the low 33 bits and the partition id above.
_ROW_BITS = 33
_NUMBERS_PER_CHUNK = 10_000


def with_row_number(
    df: DataFrame, order_by: Ordering, output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, 1-based global row number. The result is cheap to read repeatedly."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    # Collects only one row per partition to the driver, regardless of partition size.
    sizes = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = expr(f"array({', '.join(f'{start}L' for start in offsets)})")[partition_id]
    return partitioned.withColumn(
        output_col, offset + col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    )


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `amount` within each group, including the current row."""
    partitioned = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    offset_window = Window.partitionBy(*group_by).orderBy("_slice")
    join_key = struct("_slice", *group_by)
    # Only a partition's first group can start in an earlier partition, so there is at most one
    # offset row per partition.
    offsets = (
        partitioned.groupBy("_slice", *group_by)
        .agg(F.sum(amount).alias("_subtotal"))
        .select(
            join_key.alias("_piece"),
            F.sum("_subtotal")
            .over(offset_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    local_window = (
        Window.partitionBy("_slice", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(broadcast(offsets), join_key == col("_piece"), "left")
        .withColumn(
            output_col, F.sum(amount).over(local_window) + coalesce("_carried", lit(0))
        )
        .drop("_slice", "_piece", "_carried")
    )


def with_group_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group. Null keys form their own group."""
    return with_running_total(df, group_by, order_by, lit(1), output_col)


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from `start` to `end` inclusive. Requires `start <= end`.

    Ranges are chunked and repartitioned before being exploded, so a long range runs in parallel.
    """
    chunk_start = col("_chunk")
    # Without an explicit count, Spark would coalesce the few chunk rows into a single partition.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbers = sequence(chunk_start, least(chunk_start + _NUMBERS_PER_CHUNK - 1, end))
    return (
        df.withColumn("_chunk", explode(sequence(start, end, lit(_NUMBERS_PER_CHUNK))))
        .repartition(num_partitions, *df.columns, chunk_start)
        .select(*df.columns, explode(numbers).alias(output_col))
    )


def batch_number(position: Column | str, batch_size: int) -> Column:
    """Return the 1-based batch number of `position`, with `batch_size` rows per batch."""
    return call_function("div", _to_column(position) - 1, lit(batch_size)) + 1


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1.

    Spark applies the rank filter both before and after the shuffle, so a group's task receives
    at most `n` rows from each input partition.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(col(output_col) <= n)


def filter_oldest_keys(
    df: DataFrame, key: str, time_col: str, limit: int | None
) -> DataFrame:
    """Keep all rows of the `limit` keys with the earliest `time_col`, or every row if no limit."""
    if limit is None:
        return df
    oldest = (
        df.groupBy(key)
        .agg(F.min(time_col).alias(time_col))
        .orderBy(time_col, key)
        .limit(limit)
    )
    return df.join(oldest.select(key), key, "left_semi")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Ordering) -> DataFrame:
    """Keep the first row per key by `order_by` (ascending, nulls first), aggregating map-side."""
    value_cols = [column for column in df.columns if column not in keys]
    first_row = min_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")


def collect_ordered_list(value: Column | str, order_by: Ordering) -> Column:
    """Collect a group's values into an ordered array. The caller must bound the group size."""
    entries = collect_list(struct(*order_by, _to_column(value).alias("_value")))
    return sort_array(entries)["_value"]


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
