"""Access to the shared folder: fiscal XML files and ERP exports in a directory tree of any depth.

Jobs select files by path alone, and fetch content only for the files they use.
"""

import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_replace,
    sha2,
    split,
    substr,
    upper,
    url_decode,
)

from cuadre.functions.text import base_name
from cuadre.operators.joins import anti_join, union_all
from cuadre.operators.lineage import stage
from cuadre.operators.sieves import KeyFilter
from cuadre.settings import Settings
from cuadre.sources.books import Books
from cuadre.sources.files import Folder
from cuadre.sources.row_numbers import with_row_numbers

_XML_SUFFIX = ".XML"
_SCHEME_AND_HOST_PATTERN = "^[^:/]+:(//[^/]*)?"
_BYTES_PER_BATCH = 1 << 24
_NAMES_PER_BATCH = 10_000
_ENTRY_SCHEMA = "path string, modified_at timestamp_ntz, is_file boolean"


class FolderTable:
    """A folder backed by a table or stream of `(path, modified_at, content)` rows."""

    def __init__(self, files: DataFrame) -> None:
        self.files = files
        self.listing = files.select("path", "modified_at")

    def narrowed_to(self, paths_df: DataFrame) -> "FolderTable":
        """Prefilter to the `path`s in a materialized DataFrame, to avoid shuffling other files.

        The filter is approximate, so a few other files may remain.
        """
        return FolderTable(KeyFilter(paths_df, "path").matching(self.files))

    def fetch(self, paths_df: DataFrame) -> DataFrame:
        """Add to each row the `content` of the file at its `path`."""
        return paths_df.join(self.files.select("path", "content"), "path")

    def lines(self, subfolder: str) -> DataFrame:
        """Return `(path, line_no, raw)` for each LF-delimited line of the files in `subfolder`."""
        text = make_valid_utf8(col("content").cast("string"))
        # Parsing a line costs far more than shuffling it, so spread large files across partitions.
        return (
            self.files.filter(col("path").startswith(f"{subfolder}/"))
            .select("path", posexplode(split(text, "\n")).alias("index", "raw"))
            .select("path", (col("index") + 1).alias("line_no"), "raw")
            .repartition("path", "line_no")
        )


class FolderTree:
    """A file system folder with the `FolderTable` interface. Paths are relative and times are UTC.

    All files are included, even hidden or empty ones that Spark's own reader would skip.
    Executors list the tree and read the files, so no file names pass through the driver.
    The task functions are nested so that they are pickled by value.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, root)
        self._tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    @cached_property
    def listing(self) -> DataFrame:
        """`(path, modified_at)` of all files, listed breadth-first and staged. No file is opened.

        A mounted file system needs one stat call per entry. A single task therefore reads only a
        directory's entry names, and the stat calls are distributed across all tasks.
        """
        filesystem, root_path = self._folder.for_tasks()
        is_mounted = isinstance(filesystem, fs.LocalFileSystem)

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for folder in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                with os.scandir(folder) as entries:
                    while paths := [
                        entry.path for entry in islice(entries, _NAMES_PER_BATCH)
                    ]:
                        yield pa.record_batch({"path": paths})

        def stat_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            requests = (batch["path"].to_pylist() for batch in batches)
            if not is_mounted:
                requests = (
                    fs.FileSelector(folder)
                    for folders in requests
                    for folder in folders
                )
            for entries in map(filesystem.get_file_info, requests):
                infos = [
                    e
                    for e in entries
                    if e.type in (fs.FileType.File, fs.FileType.Directory)
                ]
                columns = {
                    "path": pa.array([entry.path for entry in infos], pa.string()),
                    "modified_at": pa.array(
                        [entry.mtime for entry in infos], pa.timestamp("us")
                    ),
                    "is_file": pa.array([entry.is_file for entry in infos], pa.bool_()),
                }
                yield pa.record_batch(columns)

        levels, folders = [], self._spark.range(1, numPartitions=1).select(
            lit(root_path).alias("path")
        )
        while folder_count := folders.count():
            paths = folders.repartition(min(folder_count, self._tasks), "path")
            if is_mounted:
                paths = paths.mapInArrow(list_entries, "path string")
                paths = paths.repartition(self._tasks, "path")
            levels.append(stage(paths.mapInArrow(stat_entries, _ENTRY_SCHEMA)))
            folders = levels[-1].filter(~col("is_file"))
        relative_path = substr("path", lit(len(root_path.rstrip("/")) + 2)).alias(
            "path"
        )
        return union_all(levels).filter("is_file").select(relative_path, "modified_at")

    @property
    def files(self) -> DataFrame:
        """The whole folder as a `folder_files` table."""
        return self.fetch(self.listing)

    def narrowed_to(self, paths_df: DataFrame) -> "FolderTree":
        """Return the folder unchanged, since files are only read when fetched."""
        return self

    def fetch(self, paths_df: DataFrame) -> DataFrame:
        """Add to each row the `content` of the file at its `path`, without opening other files.

        Rows are repartitioned before the files are read, so no content is shuffled. The job fails
        if a file has been deleted since it was listed.
        """
        filesystem, root_path = self._folder.for_tasks()

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                contents, buffered_bytes = [], 0
                for end, path in enumerate(batch["path"].to_pylist(), start=1):
                    with filesystem.open_input_stream(
                        f"{root_path}/{path}", compression=None
                    ) as file:
                        contents.append(file.read())
                    buffered_bytes += len(contents[-1])
                    if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                        rows = batch[end - len(contents) : end]
                        yield rows.append_column(
                            "content", pa.array(contents, pa.binary())
                        )
                        contents, buffered_bytes = [], 0

        schema = paths_df.withColumn("content", lit(None).cast("binary")).schema
        return paths_df.repartition(self._tasks, *paths_df.columns).mapInArrow(
            read_files, schema
        )

    def lines(self, subfolder: str) -> DataFrame:
        """Return the same rows as `FolderTable.lines`, splitting large files across tasks.

        Only files that Spark skips, such as those whose name starts with a dot, are read whole.
        """
        subtree = FolderTree(self._spark, f"{self._folder.path}/{subfolder}")
        text_df = self._spark.read.text(
            subtree._folder.path, lineSep="\n", recursiveFileLookup=True
        )
        # Spark reports file paths as URIs, in which a plus sign is literal rather than a space.
        file_path = url_decode(regexp_replace("source_file", r"\+", "%2B"))
        file_path = regexp_replace(file_path, _SCHEME_AND_HOST_PATTERN, "")
        root = re.sub(_SCHEME_AND_HOST_PATTERN, "", self._folder.path).rstrip("/")
        scanned_lines = with_row_numbers(text_df, "line_no").select(
            substr(file_path, lit(len(root) + 2)).alias("path"),
            col("line_no").cast("int"),
            make_valid_utf8("value").alias("raw"),
        )
        listed_files = subtree.listing.withColumn(
            "path", concat(lit(f"{subfolder}/"), "path")
        )
        skipped_files = FolderTable(
            self.fetch(anti_join(listed_files, scanned_lines, "path", skewed=False))
        )
        return scanned_lines.unionByName(skipped_files.lines(subfolder))


SharedFolder = FolderTable | FolderTree


def shared_folder(books: Books, settings: Settings) -> SharedFolder:
    """Return the configured folder, listed once per run, or else the `folder_files` table."""
    if settings.shared_folder is None:
        return FolderTable(books["folder_files"])
    root = settings.shared_folder
    return books.once(("shared_folder", root), lambda _: FolderTree(books.spark, root))


def filter_xml_files(files: DataFrame) -> DataFrame:
    """Keep files named `<uuid>.xml` (case-insensitive) and add an uppercase `uuid` column."""
    file_name = upper(base_name())
    uuid = left(file_name, length(file_name) - len(_XML_SUFFIX))
    return files.filter(file_name.endswith(_XML_SUFFIX)).withColumn("uuid", uuid)


def build_fiscal_file_index(folder: SharedFolder) -> DataFrame:
    """Return `(uuid, path)` for each fiscal document's XML, keeping the greatest path per uuid."""
    return (
        filter_xml_files(folder.listing)
        .groupBy("uuid")
        .agg(F.max("path").alias("path"))
    )


def flatten_files(folder: SharedFolder) -> DataFrame:
    """Deduplicate files by lowercase base name, keeping the content of the greatest path.

    `copies` counts the files with that name and `versions` their distinct contents. Contents are
    compared by SHA-256, so only digests are shuffled during deduplication.
    """
    deduplicated_df = (
        folder.files.groupBy(
            lower(base_name()).alias("file_name"), sha2("content", 256)
        )
        .agg(F.max("path").alias("path"), count("*").alias("copies"))
        .groupBy("file_name")
        .agg(
            F.max("path").alias("path"),
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
        )
    )
    size = octet_length("content").cast("long").alias("size")
    return folder.fetch(deduplicated_df).select(
        "file_name", "path", "content", size, "copies", "versions"
    )
