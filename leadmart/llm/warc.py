"""Archive web pages as WARC files with a capture index, and retrieve them by URL.

An archive folder contains `warc/*.warc.gz`, the index shards in `index/`, and the shard manifest
in `shards/`, which is written last and commits the archive.

Null `html` is stored as an empty payload. Pages without a URL are indexed under `urn:page:<id>`,
and null ids are preserved. Every row gets its own record, including duplicate rows, and payloads
are never truncated. Extra columns are ignored, and empty input produces an empty archive.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    sha2,
    struct,
    substring_index,
    unhex,
)

from leadmart.llm import batches, capture_index, documents, warc_records
from leadmart.llm.shipping import ship_package
from leadmart.llm.task_files import TaskFolder, attempt_file_name
from leadmart.llm.warc_records import Capture, DamagedArchiveError, Record, target_uri
from leadmart.operators.lineage import scratch_table
from leadmart.sources.files import Folder

# Below this size, storing a payload again is cheaper than referencing it from a revisit record.
MIN_REVISIT_BYTES = 1000

# Roll over to a new file once the current one reaches this size.
FILE_BYTES = 1 << 30

# Records in the same file block of this size are read sequentially by a single task.
_READ_BYTES = 1 << 19


class Archive:
    """Reader for an archive written by `write_archive`.

    Every lookup returns `page_id`, `url`, `record_type` (response or revisit), `refers_to` (the id
    of a revisit's response) and the full `payload`, which for a revisit comes from that response.
    """

    def __init__(self, spark: SparkSession, folder: str):
        ship_package(spark)
        self.folder = Folder(spark, folder).path
        self._shards = capture_index.list_shards(spark, self.folder)

    def fetch_pages(self, pages: DataFrame) -> DataFrame:
        """Fetch the captures matching each `url` and `page_id` pair."""
        return self._fetch(pages, arrow_udf(_page_prefixes, "string")("url", "page_id"))

    def fetch_urls(self, urls: DataFrame) -> DataFrame:
        """Fetch all captures of each `url` after normalization; see `capture_index.url_key`."""
        return self._fetch(urls, concat(_url_key("url"), lit(" ")))

    def fetch_sites(self, hosts: DataFrame) -> DataFrame:
        """Fetch all captures of each `host` and its subdomains, on any port."""
        host_key = substring_index(_url_key(concat(lit("http://"), "host")), ")", 1)
        return self._fetch(
            hosts, explode(array(*(concat(host_key, lit(c)) for c in "),:")))
        )

    def _fetch(self, requests: DataFrame, prefix: Column) -> DataFrame:
        prefixes = requests.select(prefix.alias("prefix")).dropna()
        locations = capture_index.lookup_captures(prefixes, self.folder, self._shards)
        # Locations are far smaller than their records, so AQE must not coalesce by input size.
        n_partitions = int(
            requests.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = locations.repartition(
            n_partitions, "file", floor(col("offset") / _READ_BYTES)
        )
        return batches.map_partitions(
            partitioned.sortWithinPartitions("file", "offset"),
            partial(_read_records, folder=self.folder, shards=self._shards),
            "page_id long, url string, record_type string, refers_to long, payload binary",
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    block_lines: int = capture_index.BLOCK_LINES,
) -> Archive:
    """Write pages (`page_id`, `url`, `html`) to a new archive in a folder shared by all executors.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response and the others as revisits. Null ids rank lowest, and pages tied for
    the largest id are all responses. Raises `FileExistsError` if the folder already has an archive.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.has("shards"):
        raise FileExistsError(f"{target.path} already holds an archive.")
    payload = documents.text_or_empty("html").cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    write_partition = partial(
        _write_files, folder=target.path, date=date, file_bytes=file_bytes
    )
    index_lines = batches.map_partitions(
        _with_originals(pages, min_revisit_bytes), write_partition, "line string"
    )
    capture_index.write_index(scratch_table(index_lines), target.path, block_lines)
    return Archive(spark, folder)


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the `original` that each revisit refers to, grouping only digests and never payloads."""
    digest = unhex(sha2("payload", 256))
    large_pages = pages.where(length("payload") >= min_bytes)
    digests = scratch_table(
        large_pages.select("page_id", "url", digest.alias("digest"))
    )
    duplicate_digests = scratch_table(
        digests.groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("n_rows"),
        )
        .where("n_rows > 1")
    )
    revisits = scratch_table(
        documents.join_skewed(digests, duplicate_digests, "digest", "inner")
        .where("NOT page_id <=> original.page_id")
        .select(col("page_id").alias("revisit_id"), "digest", "original")
        .distinct()
    )
    is_revisit = expr("page_id <=> revisit_id") & (digest == col("digest"))
    return pages.join(revisits, is_revisit, "left").select(*pages.columns, "original")


def _write_files(
    rows: Iterable[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[dict]:
    def write_records() -> Iterator[tuple[str]]:
        task_folder = TaskFolder(folder)
        members = _build_gzip_members(rows, date)
        for first_member in members:
            file_name = f"{attempt_file_name('warc')}.warc.gz"
            with task_folder.create(file_name) as file:
                offset = file.write(
                    warc_records.build_warcinfo_record(
                        file_name.rpartition("/")[2], date
                    )
                )
                for capture, is_revisit, member in chain([first_member], members):
                    location = {
                        "file": file_name,
                        "offset": offset,
                        "length": file.write(member),
                    }
                    details = (
                        location if is_revisit else location | {"holds": capture.digest}
                    )
                    yield (
                        capture_index.format_index_line(
                            capture.uri, capture.page_id, **details
                        ),
                    )
                    if (offset := offset + len(member)) >= file_bytes:
                        break

    return batches.iter_column_batches(write_records(), ["line"])


def _build_gzip_members(
    rows: Iterable[pa.RecordBatch], date: str
) -> Iterator[tuple[Capture, bool, bytes]]:
    def build_capture(page: dict, digest: str) -> Capture:
        return Capture(
            page["page_id"], target_uri(page["url"], page["page_id"]), digest
        )

    for batch in rows:
        for page in batch.to_pylist():
            capture = build_capture(page, warc_records.compute_digest(page["payload"]))
            original = page["original"] and build_capture(
                page["original"], capture.digest
            )
            member = warc_records.build_page_record(
                capture, page["payload"], date, original
            )
            yield capture, original is not None, member


def _read_records(
    rows: Iterable[pa.RecordBatch], folder: str, shards: list
) -> Iterator[dict]:
    task_folder = TaskFolder(folder)
    index = capture_index.IndexReader(task_folder, shards)

    def read_record(location: dict) -> Record:
        member = task_folder.read(
            location["file"], location["offset"], location["length"]
        )
        return warc_records.parse_record(member)

    @lru_cache(maxsize=64)
    def load_payload(original: Capture) -> bytes:
        prefix = capture_index.capture_prefix(original.uri, original.page_id).encode()
        for details in map(capture_index.details_of, index.lines_with(prefix)):
            if details.get("holds") == original.digest:
                return read_record(details).payload
        raise DamagedArchiveError(f"The response {original.record_id} is missing.")

    def resolve_record(record: Record) -> tuple:
        (page_id, uri, _), original = record.capture, record.original
        if original:
            return page_id, uri, "revisit", original.page_id, load_payload(original)
        return page_id, uri, "response", None, record.payload

    records = (
        resolve_record(read_record(location))
        for batch in rows
        for location in batch.to_pylist()
    )
    column_names = "page_id", "url", "record_type", "refers_to", "payload"
    return batches.iter_column_batches(records, column_names, size=256)


def _url_key(url: Column | str) -> Column:
    def compute_url_keys(urls: pa.Array) -> pa.Array:
        uris = (target_uri(url, None) if url else None for url in urls.to_pylist())
        return pa.array(
            [uri and capture_index.url_key(uri) for uri in uris], pa.string()
        )

    return arrow_udf(compute_url_keys, "string")(url)


def _page_prefixes(urls: pa.Array, page_ids: pa.Array) -> pa.Array:
    pages = zip(urls.to_pylist(), page_ids.to_pylist(), strict=True)
    prefixes = [
        capture_index.capture_prefix(target_uri(url, page_id), page_id)
        for url, page_id in pages
    ]
    return pa.array(prefixes, pa.string())
