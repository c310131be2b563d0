"""Tests for WARC archives and their index: exact round trips, revisits, lookups and corruption."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from cuadre.llm.capture_index import url_key
from cuadre.llm.queries import archived_pages
from cuadre.llm.warc import fetch_pages, read_records, write_archive
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
# A third of the pages share a URL, and a quarter have identical HTML.
PAGES = [
    (
        n,
        (
            f"https://site{n % 4}.example.org/{n}"
            if n % 3
            else "https://busy.example.net/"
        ),
        f"<p>{generate_text(n if n % 4 else 0, 30)}</p>",
    )
    for n in range(120)
]


def make_urls_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive") / "with spaces")
    write_archive(
        spark.createDataFrame(PAGES, SCHEMA),
        archive_dir,
        file_bytes=4_000,
        lines_per_block=7,
    )
    return archive_dir


def test_archives_edge_case_pages(spark, make_corpus):
    rows = [
        (1, "http://a.org/", "é"),
        (3, "http://a.org/", "é"),
        (2, None, "é"),
        (None, "", "é"),
    ]
    rows += [
        (4, "not a\r\nurl", None),
        (5, "http://ñ.org/🙂", ""),
        (None, "http://b.org", "alone"),
    ]
    rows += [(6, "http://c.org", "WARC/1.1\r\n\r\nx: y\r\n\r\n")] * 2
    rows += [
        (7, "http://d.org", generate_text(7, 300_000)),
        (0, "http://e.org", "0"),
        (-1, "?", "0"),
    ]
    refers_to = [3, None, 3, 3, 5, None, None, None, None, None, None, 0]
    expected = []
    for (page_id, _, html), original_id in zip(rows, refers_to, strict=True):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "response" if original_id is None else "revisit"
        expected.append((page_id, len(payload), digest, record_type, original_id))
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(archived_pages(spark, make_corpus(pages=pages_df)), expected)


@pytest.mark.usefixtures("as_if_large")
def test_fetches_all_pages_from_sharded_index(spark, out_dir):
    pages_df = spark.createDataFrame(PAGES, SCHEMA)
    write_archive(pages_df, out_dir, lines_per_block=5)
    assert len(list(Path(out_dir).glob("index/*.idx"))) > 2
    assert_same_rows(fetch_pages(pages_df, out_dir), PAGES)


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_and_lookup_match_brute_force_on_random_pages(spark, out_dir):
    rng = random.Random(6)

    def random_url():
        return f"https://{rng.choice(['', 'a.'])}s{rng.randrange(9)}.org/{rng.randrange(25)}"

    texts = [None, "", *(generate_text(n, n % 9) for n in range(60))]
    pages = [
        (page_id, random_url(), rng.choice(texts))
        for page_id in rng.sample(range(9999), 500)
    ]
    write_archive(
        spark.createDataFrame(pages, SCHEMA),
        out_dir,
        min_revisit_bytes=12,
        lines_per_block=4,
    )
    lookup_urls = {random_url() for _ in range(200)}
    expected = []
    for page_id, page_url, html in pages:
        size = len((html or "").encode())
        original_id = max(
            other_id for other_id, _, other_html in pages if other_html == html
        )
        is_revisit = size >= 12 and original_id > page_id
        if page_url in lookup_urls:
            expected.append((page_id, size, original_id if is_revisit else None))
    records_df = read_records(make_urls_df(spark, *lookup_urls), out_dir)
    assert_same_rows(
        records_df.select("page_id", "payload_bytes", "refers_to"), expected
    )


def test_writes_standard_gzipped_warc_files(archive):
    files = list(Path(archive).glob("*.warc.gz"))
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert len(files) > 10 and content.count(b"WARC/1.1\r\n") == 120
    assert (
        content.count(b"WARC-Type: revisit") == 29
        and content.count(PAGES[0][2].encode()) == 1
    )


def test_fetch_resolves_revisit_to_original_response_html(spark, archive):
    urls_df = make_urls_df(
        spark, "HTTP://WWW.site0.example.org:80/4#top", "http://a.a/", "http://z.zz/"
    )
    assert_same_rows(fetch_pages(urls_df, archive), [PAGES[4]])


def test_prefix_lookup_returns_each_host_page_once(spark, archive):
    prefixes_df = make_urls_df(spark, "site1.example.org", "site1.example.org/1")
    records_df = read_records(prefixes_df, archive, prefix=True).select("page_id")
    assert_same_rows(records_df, [(n,) for n, url, _ in PAGES if "site1" in url])


def test_lookup_reads_only_matching_index_blocks(spark, out_dir):
    write_archive(spark.createDataFrame(PAGES, SCHEMA), out_dir, lines_per_block=7)
    (index_file,) = Path(out_dir).glob("index/*.cdx.gz")
    # Deliberately corrupt the first block, which holds the shared busy.example.net URL.
    index_file.write_bytes(bytes(100) + index_file.read_bytes()[100:])
    assert (
        read_records(make_urls_df(spark, PAGES[119][1]), out_dir).first().page_id == 119
    )
    with pytest.raises(PythonException):
        read_records(make_urls_df(spark, PAGES[0][1]), out_dir).collect()


def test_small_payloads_are_not_deduplicated(spark, out_dir):
    rows = [(1, "a", "x"), (2, "b", "x"), (3, "c", "é"), (4, "d", "é")]
    pages_df = spark.createDataFrame(rows, SCHEMA)
    write_archive(pages_df, out_dir, min_revisit_bytes=2)
    records_df = read_records(pages_df, out_dir).select("page_id", "refers_to")
    assert_same_rows(records_df, [(1, None), (2, None), (3, 4), (4, None)])


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://ann@www.Shop.Example.org:443/A/b?y=2&x=1#end": "org,example,shop)/a/b?x=1&y=2",
        "http://example.org:8080": "org,example:8080)/",
        "example.org?q=a b": "org,example)/?q=a%20b",
        None: ")/",
    }
    assert (
        dict(make_urls_df(spark, *expected).select("url", url_key("url")).collect())
        == expected
    )


def test_empty_archive_is_readable_and_not_overwritten(spark, out_dir):
    write_archive(spark.createDataFrame([], SCHEMA), out_dir)
    assert read_records(make_urls_df(spark, "http://a.org/"), out_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_archive(spark.createDataFrame(PAGES, SCHEMA), out_dir)
