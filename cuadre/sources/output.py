"""An output folder that supports atomic multi-table commits.

A step writes each table to a new subfolder and then publishes one small JSON manifest that lists
the current subfolders of every table. Readers follow the latest manifest, so partial writes from
a failed step are never visible. Files are never overwritten or deleted.

The ERP tables are partitioned by id (see `id_ranges`), and the manifest lists their partitions.
"""

import json
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from copy import deepcopy
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cuadre.session import make_scratch_path, enable_skew_join_optimization
from cuadre.sources.buckets import BucketSpec
from cuadre.sources.files import Folder
from cuadre.sources.id_ranges import (
    DEFAULT_RANGE_WIDTH,
    ID_RANGE_COLUMN,
    IDS_PER_RANGE_KEY,
    IdRanges,
    range_index,
)
from cuadre.sources.schemas import ERP_TABLES


class ConcurrentRunError(FileExistsError):
    """Raised when another run has committed to the output folder since this one read it."""


@dataclass(frozen=True)
class TableWrite:
    """A pending write to one table. Use `Append`, `Replace` or `OverwritePartitions`."""

    rows: DataFrame
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    slot: str | None = None
    options: dict[str, str] = field(default_factory=dict)


class Append(TableWrite):
    """Append the rows to the table, replacing any previously appended under the same `slot`."""


@dataclass(frozen=True)
class Replace(TableWrite):
    """Overwrite the whole table. A table written with `buckets` cannot be modified afterwards."""

    buckets: BucketSpec | None = None


@dataclass(frozen=True, kw_only=True)
class OverwritePartitions(TableWrite):
    """Overwrite selected partitions of an ERP table. See `Books.rewrite`."""

    ranges: IdRanges
    # Additional rows that are already clustered by range and are written without a shuffle.
    in_place: DataFrame | None = None


class OutputFolder:
    """The tables that steps have written under one path.

    Commits use optimistic concurrency: each one claims the next manifest name. Two runs that start
    from the same state would assign the same ids and numbers, so the second to commit fails with
    `ConcurrentRunError`.

    `ids_per_range` cannot change after the first commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, ids_per_range: int = DEFAULT_RANGE_WIDTH
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._version = self._latest_version()
        range_width = int(spark.conf.get(IDS_PER_RANGE_KEY, str(ids_per_range)))
        self._manifest = {"tables": {}, "marks": {}, "ids_per_range": range_width}
        if self._version:
            self._manifest |= json.loads(
                self._folder.read_text(_manifest_name(self._version))
            )
        self.ids_per_range: int = self._manifest["ids_per_range"]

    def _latest_version(self) -> int:
        """Find the latest manifest version by exponential search, as versions have no gaps."""
        version, stride = 0, 1
        while stride:
            if self._folder.exists(_manifest_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    @property
    def tables(self) -> list[str]:
        """The names of the tables written so far."""
        return sorted(self._manifest["tables"])

    def mark(self, name: str) -> str | int | None:
        """Return the marker an earlier commit stored as `name`, such as the last finished batch."""
        return self._manifest["marks"].get(name)

    def was_replaced(self, table: str) -> bool:
        """Return whether a step overwrote the whole table, rather than only appending to it."""
        return table in self and self._manifest["tables"][table]["replaced"]

    def rewritten(self, table: str) -> IdRanges:
        """Return the overwritten id ranges, for which this folder holds all of the table's rows."""
        return IdRanges(
            self.ids_per_range, frozenset(self._entry(table).get("rewritten", ()))
        )

    def is_bucketed(self, table: str) -> bool:
        """Return whether the table was written with a `BucketSpec`."""
        return bool(self._entry(table).get("buckets"))

    def parts(self, table: str) -> list[str]:
        """Return the table's current data folders, oldest first. Any tool can read them."""
        return [
            f"{self.path}/{table}/{part}"
            for part in self._entry(table)["parts"].values()
        ]

    def _entry(self, table: str) -> dict:
        return self._manifest["tables"].get(table, {"parts": {}})

    def read(self, table: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given `parts`. Later commits do not affect it."""
        if table not in self:
            raise KeyError(f"{self.path} holds no table {table!r}, only {self.tables}")
        entry = self._entry(table)
        parts = self.parts(table) if parts is None else list(parts)
        schema = StructType.fromJson(entry["schema"])
        if self.is_bucketed(table):
            return BucketSpec(*entry["buckets"]).read(self.spark, *parts, schema)
        if not parts:
            return self.spark.read.schema(schema).parquet()
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{table}"
        )
        return reader.load(parts, entry["format"]).drop("commit", ID_RANGE_COLUMN)

    def read_ranges(self, table: str, ranges: IdRanges | None) -> DataFrame:
        """Read the table, pruning partitions outside `ranges` where possible."""
        if ranges is None or ranges.width != self.ids_per_range:
            return self.read(table)
        indices = ranges.numbers | {None}
        return self.read(
            table,
            [part for part in self.parts(table) if _parse_range_index(part) in indices],
        )

    def fresh_path(self, name: str) -> str:
        """Return a unique path in the folder for a non-table artifact, such as a model."""
        return f"{self.path}/{name}-{uuid.uuid4().hex[:12]}"

    def commit(
        self,
        writes: dict[str, TableWrite],
        marks: dict[str, str | int] | None = None,
        sequential: bool = False,
    ) -> None:
        """Write the tables, in parallel unless `sequential`, then publish them with the markers."""
        version = self._version + 1
        commit_dir = f"commit=v{version:06d}-{uuid.uuid4().hex[:12]}"
        if bucketed_tables := list(filter(self.is_bucketed, writes)):
            raise ValueError(
                f"{self.path} holds {bucketed_tables} in buckets; write to another folder"
            )
        with ThreadPoolExecutor(
            max_workers=1 if sequential else len(writes) or 1
        ) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self._save),
                    table,
                    write,
                    commit_dir,
                )
                for table, write in writes.items()
            ]
            saved_folders = {
                table: future.result() for table, future in zip(writes, futures)
            }

        manifest = deepcopy(self._manifest)
        manifest["marks"].update(marks or {})
        for table, write in writes.items():
            is_replace = isinstance(write, Replace)
            if is_replace or table not in self:
                manifest["tables"][table] = {
                    "format": write.format,
                    "replaced": is_replace,
                    "buckets": write.buckets if is_replace else None,
                    "parts": {},
                    "schema": write.rows.schema.jsonValue(),
                }
            entry = manifest["tables"][table]
            if isinstance(write, OverwritePartitions):
                overwritten = write.ranges.numbers
                entry["parts"] = {
                    part: part
                    for part in entry["parts"]
                    if _parse_range_index(part) not in overwritten
                }
                entry["rewritten"] = sorted(self.rewritten(table).numbers | overwritten)
            entry["parts"] |= {
                write.slot or folder: folder for folder in saved_folders[table]
            }
        try:
            self._folder.publish_text(_manifest_name(version), json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentRunError(
                f"another run has written to {self.path}, so this step was not kept; start it again"
            ) from error
        self._version, self._manifest = version, manifest

    def _save(self, table: str, write: TableWrite, commit_dir: str) -> list[str]:
        """Write the rows and return the folders for the manifest, relative to the table's path."""
        df = write.rows
        path = f"{self.path}/{table}/{commit_dir}"
        if isinstance(write, Replace) and write.buckets:
            write.buckets.write(df, path)
            return [commit_dir]
        if table not in ERP_TABLES:
            writer = df.write.format(write.format).partitionBy(*write.partition_by)
            writer.options(**write.options).save(path)
            return [commit_dir]
        if isinstance(write, OverwritePartitions) and not write.ranges.numbers:
            return []
        partition_expr = range_index(self.ids_per_range)
        df = df.withColumn(ID_RANGE_COLUMN, partition_expr)
        # Appended rows have consecutive ids. Rebalance others to avoid a file per task per partition.
        if not isinstance(write, Append):
            df = df.hint("rebalance", ID_RANGE_COLUMN)
        if isinstance(write, OverwritePartitions) and write.in_place is not None:
            df = df.unionByName(
                write.in_place.withColumn(ID_RANGE_COLUMN, partition_expr)
            )
        # Every version of a partition is retained, so default to zstd unless the user set a codec.
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        df.write.partitionBy(ID_RANGE_COLUMN).parquet(path, compression=codec)
        folders = [
            f"{commit_dir}/{name}"
            for name in self._folder.names_in(f"{table}/{commit_dir}")
        ]
        return [folder for folder in folders if _parse_range_index(folder) is not None]


def open_output(spark: SparkSession, out_dir: str | None) -> OutputFolder:
    """The output folder of a job: `out_dir`, or a fresh one under `spark.checkpoint.dir`."""
    enable_skew_join_optimization(spark)
    return OutputFolder(spark, out_dir or make_scratch_path(spark, "output"))


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:06d}.json"


def _parse_range_index(part: str) -> int | None:
    column, _, value = part.rpartition("/")[2].partition("=")
    return int(value) if column == ID_RANGE_COLUMN else None
