"""Writes and range reads of binary files in a folder shared by all executors.

Each file is written to a hidden temporary path and then renamed using its content hash. Writes are
therefore idempotent: a retried task publishes the same file again, and a lost task leaves only a
temporary file. A manifest table, which Spark commits afterwards, defines the files in an output.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import xxhash
from pyarrow import fs
from pyspark import TaskContext


class PendingFile:
    """A temporary file in `folder` that gets its final name, ending in `suffix`, on publish."""

    def __init__(self, folder: str, suffix: str) -> None:
        self._files, self._folder = _resolve_filesystem(folder)
        self._files.create_dir(self._folder)
        self._suffix = suffix
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.draft"
        self._stream = self._files.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._content = xxhash.xxh3_128()
        self.size = 0

    def append(self, data: bytes) -> int:
        """Append `data` and return its start offset."""
        self._stream.write(data)
        self._content.update(data)
        self.size += len(data)
        return self.size - len(data)

    def publish(self) -> str:
        """Close the file, move it to its final name and return that name."""
        self._stream.close()
        partition_id = TaskContext.get().partitionId()
        name = f"{partition_id:05d}-{self._content.hexdigest()}{self._suffix}"
        self._files.move(self._draft, f"{self._folder}/{name}")
        return name


def write_file(folder: str, suffix: str, data: bytes) -> str:
    """Write and publish a small file in one call, and return its name."""
    pending_file = PendingFile(folder, suffix)
    pending_file.append(data)
    return pending_file.publish()


def read_file(folder: str, name: str) -> bytes:
    """Read the full contents of a small file."""
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_file(f"{path}/{name}") as file:
        return file.read()


def read_ranges(folder: str, ranges: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
    """Yield the bytes of each `(name, offset, length)`; consecutive ranges reuse the open file."""
    filesystem, path = _resolve_filesystem(folder)
    for name, file_ranges in groupby(ranges, itemgetter(0)):
        with filesystem.open_input_file(f"{path}/{name}") as file:
            for _, offset, length in file_ranges:
                data = file.read_at(length, offset)
                if len(data) != length:
                    raise ValueError(f"{name} is cut off before byte {offset + length}")
                yield data


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow filesystem and path."""
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/*", "/", folder))
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))
