"""Write web pages to WARC 1.1 archives with payload deduplication, and fetch them by URL.

Each record is a separate gzip member, so it can be read independently using the byte range in the
capture index. An archive folder contains the `*.warc.gz` files and an `index` subfolder.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    floor,
    length,
    lit,
    nullif,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cuadre.llm.batches import MEGABYTE
from cuadre.llm.capture_index import CAPTURE_SCHEMA, find_captures, write_index
from cuadre.llm.shared_files import PendingFile, read_ranges
from cuadre.operators.joins import skew_join
from cuadre.operators.lineage import stage
from cuadre.sources.files import Folder

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string,"
    " payload binary, refers_to long, refers_to_url string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_GZIP_WBITS = 31
_RECORDS_PER_FILE = 100_000
_BYTES_PER_BATCH = 8 * MEGABYTE
_BYTES_PER_READER = MEGABYTE


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    compression: int = 3,
    lines_per_block: int = 3_000,
) -> None:
    """Write one WARC record per `(page_id, url, html)` row to a new folder and build its index.

    The payload is the UTF-8 encoded html; null is treated as empty. Payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the largest page_id becomes the response and
    the others become revisits of it. Null ids sort lowest, and rows tied for the largest id are all
    responses. A null or empty URL is written as `about:blank`, and spaces and control characters
    in a URL as `%20`. Other columns are ignored, and empty input produces a valid, empty archive.
    """
    archive_dir = Folder(pages.sparkSession, folder)
    if archive_dir.exists("index/shards"):
        raise FileExistsError(f"{folder} already holds an archive")
    utc_time = captured_at.astimezone(UTC)
    writer = partial(
        _write_files,
        folder=archive_dir.path,
        date=f"{utc_time:%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
        compression=compression,
        schema=_arrow_schema(CAPTURE_SCHEMA),
    )
    captures = stage(
        _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
            writer, CAPTURE_SCHEMA
        )
    )
    write_index(
        captures,
        f"{archive_dir.path}/index",
        f"{utc_time:%Y%m%d%H%M%S}",
        lines_per_block,
    )


def read_records(urls: DataFrame, folder: str, prefix: bool = False) -> DataFrame:
    """Read the records that `find_captures` matches for the `url` column, as `RECORD_SCHEMA` rows.

    `payload_bytes` and `payload_digest` (a base32 SHA-1) describe the full payload even for a
    revisit, whose `payload` is null. A payload that does not match its digest fails the job.
    """
    folder = Folder(urls.sparkSession, folder).path
    captures = find_captures(_with_target_url(urls), f"{folder}/index", prefix)
    # Repartition explicitly, or Spark would size tasks by the index rows instead of the records.
    num_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        captures.select("filename", "offset", "length")
        .repartition(
            num_partitions, "filename", floor(col("offset") / _BYTES_PER_READER)
        )
        .sortWithinPartitions("filename", "offset")
        .mapInArrow(
            partial(_read, folder=folder, schema=_arrow_schema(RECORD_SCHEMA)),
            RECORD_SCHEMA,
        )
    )


def fetch_pages(urls: DataFrame, folder: str, prefix: bool = False) -> DataFrame:
    """Return `(page_id, url, html)` for matching records, resolving revisits to their responses."""
    records = stage(read_records(urls, folder, prefix))
    is_response = col("record_type") == "response"
    revisits = records.where(~is_response).drop("payload")
    originals = (
        read_records(revisits.select(col("refers_to_url").alias("url")), folder)
        .where(is_response)
        .groupBy(struct("page_id", "payload_digest").alias("original"))
        .agg(first("payload").alias("payload"))
    )
    join_key = struct(col("refers_to").alias("page_id"), "payload_digest")
    resolved = skew_join(
        revisits.withColumn("original", join_key), originals, "original"
    )
    page_cols = ["page_id", "url", col("payload").cast("string").alias("html")]
    return (
        records.where(is_response)
        .select(*page_cols)
        .unionByName(resolved.select(*page_cols))
    )


def _with_target_url(df: DataFrame) -> DataFrame:
    url = nullif(regexp_replace("url", r"[\x00-\x20]", "%20"), lit(""))
    return df.withColumn("url", coalesce(url, lit(_PLACEHOLDER_URL)))


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return `(page_id, url, payload, refers_to, refers_to_url)`, marking duplicates as revisits.

    The last two columns are null for a response. The aggregation groups by digest rather than by
    payload. When there are few duplicates, they are broadcast and no payload is shuffled.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = _with_target_url(pages).select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    duplicates = stage(
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    return hashed_pages.join(duplicates, "content", "left").select(
        "page_id",
        "url",
        "payload",
        when(is_revisit, col("original.page_id")).alias("refers_to"),
        when(is_revisit, col("original.url")).alias("refers_to_url"),
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    file_bytes: int,
    compression: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to rolling WARC files and yield each file's captures."""
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    for first_page in pages:
        file, captures = PendingFile(folder, ".warc.gz"), []
        for page in chain([first_page], pages):
            member = zlib.compress(
                _format_record(date=date, **page), compression, _GZIP_WBITS
            )
            byte_range = {"offset": file.append(member), "length": len(member)}
            captures.append(
                {"url": page["url"], "page_id": page["page_id"]} | byte_range
            )
            if file.size >= file_bytes or len(captures) == _RECORDS_PER_FILE:
                break
        file_info = {"filename": file.publish()}
        yield pa.RecordBatch.from_pylist(
            [capture | file_info for capture in captures], schema
        )


def _format_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    refers_to: int | None,
    refers_to_url: str | None,
    date: str,
) -> bytes:
    digest = _digest(payload)
    is_response = refers_to is None
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (payload if is_response else b"")
    )
    fields = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if not is_response:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(refers_to, refers_to_url, digest, date),
            "WARC-Refers-To-Target-URI": refers_to_url,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": refers_to,
        }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _read(
    batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    ranges = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    records, buffered_bytes = [], 0
    for member in read_ranges(folder, ranges):
        record = zlib.decompress(member, _GZIP_WBITS)
        records.append(_parse_record(record))
        buffered_bytes += len(record)
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(records, schema)
            records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _parse_record(record: bytes) -> dict:
    warc_header, _, body = record.partition(_BLANK_LINE)
    fields = _fields(warc_header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _BLANK_LINE
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(_fields(http_header)["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
        "refers_to": refers_to and int(refers_to),
        "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
    }


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, url: str, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {digest}').urn}>"


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
