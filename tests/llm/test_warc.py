"""Test writing archives and reading them back, both through the index and as plain WARC files."""

import gzip
import re
from collections import Counter
from pathlib import Path

import pytest

from leadmart.llm import warc_records
from leadmart.llm.capture_index import IndexReader, list_shards, url_key
from leadmart.llm.task_files import TaskFolder
from leadmart.llm.warc import write_archive
from leadmart.operators.sizing import create_local_df
from leadmart.session import temporary_setting
from tests.llm.corpora import to_multiset

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic pages. 500 two-byte characters just meet the payload size threshold for revisit records.
LARGE, SMALL = "é" * 500, "x" * 999
ROWS = [
    *((n, f"https://s{n % 7}.example.org/{n}", f"<p>{n}</p>" * 40) for n in range(100)),
    *((n, "http://www.example.com/hot?b=2&a=1", LARGE) for n in range(100, 160)),
    (159, "http://www.example.com/hot?b=2&a=1", LARGE),
    (None, "http://example.community/", LARGE),
    (200, "http://example.com:8080/small", SMALL),
    (201, "http://example.com:8080/small", SMALL),
    (202, None, None),
    (None, None, ""),
    (203, "no url\r\nWARC-Type: revisit ☃", "a\r\n\r\nWARC/1.1\r\n\r\n"),
    (204, "http://[::1]:x/long", "long " * 400_000),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives") / "crawl [1] 100%"
    pages = create_local_df(spark, ROWS, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS digest"
    )
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        return write_archive(pages, str(folder), file_bytes=4000, block_lines=4)


def test_pages_round_trip_unchanged(spark, archive):
    def build_expected_row(page_id, html):
        is_revisit = html == LARGE and page_id != 159
        record_fields = ("revisit", 159) if is_revisit else ("response", None)
        return page_id, *record_fields, (html or "").encode()

    actual = archive.fetch_pages(create_local_df(spark, ROWS, PAGES_SCHEMA))
    assert to_multiset(actual.drop("url")) == Counter(
        build_expected_row(page_id, html) for page_id, _, html in ROWS
    )


def test_fetches_captures_by_url_and_by_site(spark, archive):
    def collect_page_ids(captures):
        return sorted(row.page_id for row in captures.collect())

    urls = [
        "HTTPS://example.com:443/hot?a=1&b=2#top",
        "https://s1.example.org/1",
        "a",
        "zz",
        None,
    ]
    actual = archive.fetch_urls(
        create_local_df(spark, [(url,) for url in urls], "url string")
    )
    assert collect_page_ids(actual) == [1, *range(100, 160), 159]
    hosts = create_local_df(
        spark, [("example.com",), ("s0.example.org",), (None,)], "host string"
    )
    assert collect_page_ids(archive.fetch_sites(hosts)) == [
        *range(0, 100, 7),
        *range(100, 160),
        159,
        200,
        201,
    ]


def test_lookup_reads_only_the_block_index_and_a_few_blocks(spark, archive):
    reads = []

    class ReadTrackingFolder(TaskFolder):
        def read(self, name, *byte_range):
            reads.append((Path(name).suffix, bool(byte_range)))
            return super().read(name, *byte_range)

    shards = list_shards(spark, archive.folder)
    assert len(shards) > 2
    for n in range(100):
        reads.clear()
        reader = IndexReader(ReadTrackingFolder(archive.folder), shards)
        assert len(list(reader.lines_with(f"org,example,s{n % 7})/{n} ".encode()))) == 1
        assert set(reads) == {(".idx", False), (".gz", True)} and len(reads) <= 4


def test_output_files_use_standard_warc_format(archive):
    type_counts = Counter()
    paths = list(Path(archive.folder.removeprefix("file:"), "warc").iterdir())
    for path in paths:
        remaining = gzip.decompress(path.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            type_counts[re.match(rb"WARC/1.1\r\nWARC-Type: (\w+)", header)[1]] += 1
            remaining = remaining[
                int(re.search(rb"\nContent-Length: (\d+)", header)[1]) + 4 :
            ]
    assert type_counts == {
        b"warcinfo": len(paths),
        b"revisit": 60,
        b"response": len(ROWS) - 60,
    }
    assert len(paths) > 10


def test_writing_to_existing_archive_raises(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(create_local_df(spark, [], PAGES_SCHEMA), archive.folder)


def test_parsing_corrupted_record_raises():
    capture = warc_records.Capture(
        1, "urn:page:1", warc_records.compute_digest(b"payload")
    )
    member = warc_records.build_page_record(
        capture, b"payload", "2025-01-01T00:00:00Z", None
    )
    assert warc_records.parse_record(member) == (capture, None, b"payload")
    corrupted = gzip.compress(
        gzip.decompress(member).replace(b"\npayload", b"\npayloat")
    )
    with pytest.raises(warc_records.DamagedArchiveError):
        warc_records.parse_record(corrupted)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        (
            "https://user@WWW.Blog.example.org:443/Post?b=2&a=1#x",
            "org,example,blog)/post?a=1&b=2",
        ),
        ("http://example.org", "org,example)/"),
        ("http://example.org:8080?", "org,example:8080)/"),
        ("urn:Page:7", "urn:page:7"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key
