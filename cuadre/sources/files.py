"""Read and write small metadata files on any file system that Spark is configured to access."""

import os
import re
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path_type = self._jvm.org.apache.hadoop.fs.Path
        root = self._path_type(str(path))
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()

    def _child(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._fs.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """List a subfolder's entry names, sorted. Use only where the entry count is bounded."""
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(name))
        )

    def stamp(self, name: str) -> tuple[int, int, int] | None:
        """Return an entry's file count, total size and modification time, or None if missing."""
        if not self.exists(name):
            return None
        summary = self._fs.getContentSummary(self._child(name))
        modified_at = self._fs.getFileStatus(self._child(name)).getModificationTime()
        return summary.getFileCount(), summary.getLength(), modified_at

    def for_tasks(self) -> tuple[fs.FileSystem, str]:
        """Return a PyArrow file system and path for accessing this folder from Python workers."""
        if self.path.startswith("file:"):
            return fs.LocalFileSystem(), re.sub("^file:/*", "/", self.path)
        return fs.FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", self.path), safe=":/@")
        )

    def read_text(self, name: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically, or raise `FileExistsError` if it already exists.

        If concurrent runs write the same name, exactly one succeeds. On a mounted file system a
        rename overwrites the target, so a hard link is used, which fails if the target exists. On
        HDFS the rename itself fails. Object stores without atomic rename require a single writer.
        """
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        try:
            if self.path.startswith("file:"):
                _, root = self.for_tasks()
                os.link(f"{root}/{temp_name}", f"{root}/{name}")
            elif self.exists(name) or not self._fs.rename(
                self._child(temp_name), self._child(name)
            ):
                raise FileExistsError(f"{self.path}/{name}")
        finally:
            self._fs.delete(self._child(temp_name), False)
