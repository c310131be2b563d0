"""Exact row numbers for files that are read by many tasks in parallel.

A task only knows a row's position within its own split. Adding the row counts of the file's
preceding splits gives its position in the file, and only those counts are shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from cuadre.operators.lineage import stage


def with_row_numbers(scan_df: DataFrame, column_name: str) -> DataFrame:
    """Add `source_file` and a 1-based row number within each file to an unfiltered file scan.

    The files are read once, and the result is cheap to reuse.
    """
    position_columns = {
        "source_file": col("_metadata.file_path"),
        "_split": col("_metadata.file_block_start"),
        "_serial": monotonically_increasing_id(),
    }
    staged_df = stage(scan_df.withColumns(position_columns))
    split_keys = ["source_file", "_split"]
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy("source_file").orderBy("_split")
    )
    offsets = stage(
        staged_df.groupBy(*split_keys)
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(*split_keys, (cumulative_count - col("_last")).alias("_shift"))
    )
    numbered_df = staged_df.join(offsets, split_keys).withColumn(
        column_name, col("_serial") + col("_shift")
    )
    return numbered_df.drop("_split", "_serial", "_shift")
