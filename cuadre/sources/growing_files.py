"""Incremental, exactly-once ingestion of append-only files that may be redelivered.

Each file is tracked by its path, row count and an order-sensitive checksum of its rows. A
redelivered file must start with the same rows, and only the appended rows are new. Any other
change is rejected, as it could be either a correction or a new delivery that reuses an old name.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    equal_null,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from cuadre.operators.lineage import stage
from cuadre.sources.row_numbers import with_row_numbers

_MAX_FILES_IN_ERROR = 5


class ChangedFileError(ValueError):
    """Raised when a previously loaded file no longer starts with the rows loaded from it."""


class IncrementalBatch(NamedTuple):
    """The new `rows`, and the metadata records (`files`) to append to the loaded-files log."""

    rows: DataFrame
    files: DataFrame


def read_new_rows(
    scan_df: DataFrame, path: str, loaded_files: DataFrame | None
) -> IncrementalBatch:
    """Return the rows of an unfiltered scan of `path` that `loaded_files` does not yet cover."""
    row_json = to_json(
        struct(*(name for name in scan_df.columns if name != "source_file"))
    )
    rows = with_row_numbers(scan_df, "row_no")

    def checksum(condition: Column) -> Column:
        return bit_xor(when(condition, xxhash64("row_no", row_json)))

    file_aggs = [count("*").alias("row_count"), checksum(lit(True)).alias("checksum")]
    if loaded_files is None:
        return IncrementalBatch(rows, rows.groupBy("source_file").agg(*file_aggs))

    latest_state = F.max(struct("row_count", "checksum")).alias("before")
    previous_stats = stage(loaded_files.groupBy("source_file").agg(latest_state))
    rows = rows.join(previous_stats, "source_file", "left")
    is_loaded = col("row_no") <= coalesce("before.row_count", lit(0))
    file_stats = stage(
        rows.groupBy("source_file").agg(
            *file_aggs, checksum(is_loaded).alias("of_old_rows")
        )
    )
    # Unlike the scan, the listing includes files that no longer have any rows.
    listed_files = rows.sparkSession.read.load(path, "binaryFile").select(
        "_metadata.file_path"
    )
    changed_files = (
        previous_stats.join(
            listed_files.toDF("source_file"), "source_file", "left_semi"
        )
        .join(file_stats, "source_file", "left")
        .filter(~equal_null("of_old_rows", "before.checksum"))
    )
    if examples := changed_files.orderBy("source_file").take(_MAX_FILES_IN_ERROR):
        raise ChangedFileError(
            f"{', '.join(file.source_file for file in examples)} changed in rows that were already"
            " loaded; restore those rows, and deliver new ones behind them or under a new name"
        )
    files_with_new_rows = file_stats.filter(
        ~equal_null("of_old_rows", "checksum")
    ).drop("of_old_rows")
    return IncrementalBatch(rows.filter(~is_loaded).drop("before"), files_with_new_rows)
