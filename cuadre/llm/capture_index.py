"""A two-level index that maps URLs to the locations of their captures in web archives.

Captures are sorted by a key that starts with the reversed host, so a site's pages are contiguous.
Each shard of the sorted lines is a file of independently compressed blocks (`*.cdx.gz`) with a
sparse block directory (`*.idx`) that stores only the first key and byte range of each block. A
lookup binary-searches the directory and then reads only the blocks that may contain its key. The
Parquet table `shards` is the manifest of shards and their key ranges; it is written last, and only
the shards it lists are part of the index.
"""

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    to_json,
)

from cuadre.llm.shared_files import PendingFile, read_file, read_ranges, write_file

CAPTURE_SCHEMA = "url string, page_id long, filename string, offset long, length long"

_URL_PATTERN = (
    r"(?s)^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"(\[[^\]/]*\]|[^:/?#]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
)
_MAX_KEY_SENTINEL = b"\xff"


def url_key(url: Column | str) -> Column:
    """Normalize a URL to its sort key: `https://www.A.org/b?y&x#z` becomes `org,a)/b?x&y`.

    Case, scheme, user info, `www`, default ports, query parameter order and the fragment are
    ignored. Any string yields a key, and null is treated as an empty string.
    """
    lowered = lower(coalesce(url, lit("")))
    host, port, path, query = (
        regexp_extract(lowered, _URL_PATTERN, n) for n in (1, 2, 3, 4)
    )
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")/"),
        substr(path, lit(2)),
        regexp_replace(sorted_query, "^(?=.)", "?"),
    )
    return regexp_replace(key, r"[\x00-\x20]", "%20")


def write_index(
    captures: DataFrame,
    folder: str,
    timestamp: str,
    lines_per_block: int = 3_000,
    blocks_per_shard: int = 10_000,
) -> None:
    """Index `CAPTURE_SCHEMA` rows as CDXJ lines: the key, `timestamp` and the row as JSON.

    Captures of the same URL are sorted by filename and offset, so even a hot key is spread evenly
    across shards.
    """
    sort_cols = ["key", "filename", "offset"]
    entry = concat_ws(" ", "key", lit(timestamp), to_json(struct(*captures.columns)))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
        blocks = iter(lambda: list(islice(lines, lines_per_block)), [])
        for first_block in blocks:
            yield _write_shard(
                chain([first_block], islice(blocks, blocks_per_shard - 1)), folder
            )

    (
        captures.withColumn("key", url_key("url"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(entry.cast("binary").alias("line"))
        .mapInArrow(
            write_partition,
            "first_key binary, last_key binary, blocks string, directory string",
        )
        .write.parquet(f"{folder}/shards")
    )


def find_captures(urls: DataFrame, folder: str, prefix: bool = False) -> DataFrame:
    """Return the captures whose key matches that of a value in the `url` column, each only once.

    With `prefix`, match by key prefix, e.g. to find all pages under a host or path.
    """
    # Collects only one row per shard; a shard holds a whole partition of the sorted index.
    shards = sorted(
        map(tuple, urls.sparkSession.read.parquet(f"{folder}/shards").collect())
    )
    beyond = _MAX_KEY_SENTINEL if prefix else b""
    first_keys = [shard[0] for shard in shards]
    last_keys = [shard[1] for shard in shards]

    def find_shard_ids(keys: pa.Array) -> pa.Array:
        shard_ranges = (
            range(bisect_left(last_keys, key), bisect_right(first_keys, key + beyond))
            for key in keys.to_pylist()
        )
        return pa.array(map(list, shard_ranges), pa.list_(pa.int32()))

    return (
        urls.select(url_key("url").cast("binary").alias("key"))
        .distinct()
        .select(
            explode(arrow_udf(find_shard_ids, "array<int>")("key")).alias("shard"),
            "key",
        )
        .repartition(len(shards) or 1, "shard")
        .sortWithinPartitions("shard", "key")
        .mapInArrow(partial(_search_shards, folder, shards, beyond), "entry binary")
        .select(inline(array(from_json(col("entry").cast("string"), CAPTURE_SCHEMA))))
    )


def _write_shard(blocks: Iterable[list[bytes]], folder: str) -> pa.RecordBatch:
    file = PendingFile(folder, ".cdx.gz")
    directory = []
    for lines in blocks:
        block = gzip.compress(b"\n".join(lines) + b"\n", 6, mtime=0)
        directory.append(
            b"%s %d %d\n" % (_parse_line_key(lines[0]), file.append(block), len(block))
        )
    manifest_row = {
        "first_key": _parse_line_key(directory[0]),
        "last_key": _parse_line_key(lines[-1]),
        "blocks": file.publish(),
        "directory": write_file(folder, ".idx", b"".join(directory)),
    }
    return pa.RecordBatch.from_pylist([manifest_row])


def _search_shards(
    folder: str, shards: list[tuple], beyond: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lookups = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    for shard_id, rows in groupby(lookups, itemgetter(0)):
        entries = _ShardReader(folder, *shards[shard_id][2:]).entries(
            (key for _, key in rows), beyond
        )
        while entry_batch := list(islice(entries, 10_000)):
            yield pa.record_batch({"entry": entry_batch})


class _ShardReader:
    """Looks up keys in a shard through its block directory, caching the last block read."""

    def __init__(self, folder: str, blocks: str, directory: str) -> None:
        rows = [line.split(b" ") for line in read_file(folder, directory).splitlines()]
        self._folder = folder
        self._first_keys = [key for key, _, _ in rows]
        self._ranges = [
            (blocks, int(offset), int(length)) for _, offset, length in rows
        ]
        self._loaded = None
        self._keys = []
        self._lines = []

    def entries(self, keys: Iterable[bytes], beyond: bytes) -> Iterator[bytes]:
        """Yield the JSON of lines in `[key, key + beyond]` for each key. `keys` must be sorted."""
        high = b""
        for low in keys:
            if low <= high:
                continue
            high = low + beyond
            # Start one block early: matching lines may begin at the end of the preceding block.
            first_block = max(bisect_left(self._first_keys, low) - 1, 0)
            for block_id in range(first_block, bisect_right(self._first_keys, high)):
                self._load(block_id)
                matches = slice(
                    bisect_left(self._keys, low), bisect_right(self._keys, high)
                )
                yield from (line.split(b" ", 2)[2] for line in self._lines[matches])

    def _load(self, block_id: int) -> None:
        if block_id != self._loaded:
            (compressed,) = read_ranges(self._folder, [self._ranges[block_id]])
            self._lines = gzip.decompress(compressed).splitlines()
            self._loaded, self._keys = block_id, list(map(_parse_line_key, self._lines))


def _parse_line_key(line: bytes) -> bytes:
    return line.partition(b" ")[0]
