"""A two-level index of web captures: sorted lines in compressed blocks, with a sparse block index.

Each line is `<url key> <page id> <JSON>`. Lines are range-partitioned into shards. A shard is a file
of gzip blocks, and its block index (directory) holds the first key and byte range of each block. A
key lookup takes a binary search in the block index, one range read, and a binary search in the block.
"""

import gzip
import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from leadmart.functions.text import escape_glob
from leadmart.llm import batches
from leadmart.llm.task_files import TaskFolder, attempt_file_name
from leadmart.operators.sizing import collect_at_most

BLOCK_LINES = 1000

# There is one shard per task that built the index.
MAX_SHARDS = 1_000_000

_WEB_URL = re.compile(
    r"(?P<scheme>https?)://(?:[^/?#]*@)?(?P<host>\[[^/?#]*\]|[^/?#:]*)(?::(?P<port>[^/?#]*))?"
    r"(?P<path>[^?#]*)\??(?P<query>[^#]*)"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def url_key(uri: str) -> str:
    """The key that sorts a site's pages together, such as `org,example,blog)/post?a=1&b=2`.

    The host is reversed. Case, scheme, user, `www`, default port, fragment and the order of the
    query's parameters do not count. Anything but a web address is its own key, in lower case.
    """
    url = _WEB_URL.match(uri.lower())
    if not url:
        return uri.lower()
    host = re.sub(r"^www\d*\.", "", url["host"].strip("."))
    port = (
        ""
        if url["port"] in (None, "", _DEFAULT_PORTS[url["scheme"]])
        else f":{url['port']}"
    )
    query = "&".join(sorted(url["query"].split("&")))
    return f"{','.join(host.split('.')[::-1])}{port}){url['path'] or '/'}{query and '?'}{query}"


def capture_prefix(uri: str, page_id: int | None) -> str:
    """Return the prefix shared by all index lines for a page."""
    return f"{url_key(uri)} {'-' if page_id is None else page_id} "


def format_index_line(uri: str, page_id: int | None, **metadata: str | int) -> str:
    """Format the index line for one capture."""
    return capture_prefix(uri, page_id) + json.dumps(metadata)


def details_of(line: bytes) -> dict:
    """Parse the JSON metadata from a line produced by `format_index_line`."""
    return json.loads(line.split(b" ", 2)[2])


def write_index(
    lines_df: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write the `line` column as sorted shards. The index exists once its manifest is committed."""
    write_shard = partial(_write_shard, folder=folder, block_lines=block_lines)
    sorted_df = lines_df.repartitionByRange("line").sortWithinPartitions("line")
    shards_df = batches.map_partitions(
        sorted_df, write_shard, "first_key binary, shard string"
    )
    shards_df.withColumn("number", spark_partition_id()).write.parquet(
        f"{folder}/shards"
    )


def lookup_captures(
    prefixes_df: DataFrame, folder: str, shards: Sequence[tuple[bytes, str]]
) -> DataFrame:
    """Return each capture's `file`, `offset` and `length`, once per distinct matching `prefix`.

    Candidate blocks are located first, then the lookups are repartitioned by block. This spreads a
    hot prefix across tasks and fetches each block once for all prefixes that need it.
    """

    def find_blocks(rows: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        reader = IndexReader(TaskFolder(folder), shards)
        prefixes = (
            prefix for batch in rows for prefix in batches.as_bytes(batch["prefix"])
        )
        candidates = (
            (prefix, *block)
            for prefix in prefixes
            for block in reader.blocks_with(prefix)
        )
        return batches.iter_column_batches(
            candidates, ("prefix", "shard", "offset", "length")
        )

    def search_blocks(rows: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        reader = IndexReader(TaskFolder(folder), shards)
        columns = ("file", "offset", "length")
        requests = (request for batch in rows for request in batch.to_pylist())
        captures = (
            details_of(line)
            for request in requests
            for line in reader.lines_in(**request)
        )
        return batches.iter_column_batches(
            ([capture[name] for name in columns] for capture in captures), columns
        )

    sorted_prefixes_df = (
        prefixes_df.distinct()
        .repartitionByRange("prefix")
        .sortWithinPartitions("prefix")
    )
    block_schema = "prefix binary, shard string, offset long, length long"
    blocks_df = batches.map_partitions(sorted_prefixes_df, find_blocks, block_schema)
    partitioned_df = blocks_df.repartition("shard", "offset").sortWithinPartitions(
        "shard", "offset"
    )
    return batches.map_partitions(
        partitioned_df, search_blocks, "file string, offset long, length long"
    )


def list_shards(spark: SparkSession, folder: str) -> list[tuple[bytes, str]]:
    """Return the first key and name of each shard, in index order."""
    shards_df = spark.read.parquet(escape_glob(f"{folder}/shards"))
    rows = collect_at_most(shards_df, MAX_SHARDS, "index shards")
    return [
        (bytes(row.first_key), row.shard)
        for row in sorted(rows, key=lambda row: row.number)
    ]


class IndexReader:
    """A task-local index reader with LRU caches for block indexes and blocks."""

    def __init__(self, folder: TaskFolder, shards: Sequence[tuple[bytes, str]]):
        self._folder = folder
        self._first_keys = [first_key for first_key, _ in shards]
        self._names = [name for _, name in shards]
        self._directory = lru_cache(maxsize=16)(self._read_directory)
        self._block = lru_cache(maxsize=16)(self._read_block)

    def blocks_with(self, prefix: bytes) -> Iterator[tuple[str, int, int]]:
        """Yield the shard, offset and length of each block that may hold a line with this prefix."""
        for shard in self._names[_candidate_slice(self._first_keys, prefix)]:
            first_keys, byte_ranges = self._directory(shard)
            for offset, length in byte_ranges[_candidate_slice(first_keys, prefix)]:
                yield shard, offset, length

    def lines_in(
        self, prefix: bytes, shard: str, offset: int, length: int
    ) -> list[bytes]:
        """Return the lines in one block that start with `prefix`."""
        lines = self._block(shard, offset, length)
        return lines[bisect_left(lines, prefix) : bisect_left(lines, prefix + b"\xff")]

    def lines_with(self, prefix: bytes) -> Iterator[bytes]:
        """Yield all lines that start with `prefix`, fetching blocks lazily."""
        for block in self.blocks_with(prefix):
            yield from self.lines_in(prefix, *block)

    def _read_directory(self, shard: str) -> tuple[list[bytes], list[tuple[int, int]]]:
        entries = [
            line.split(b"\t") for line in self._folder.read(f"{shard}.idx").splitlines()
        ]
        return [key for key, _, _ in entries], [
            (int(offset), int(length)) for _, offset, length in entries
        ]

    def _read_block(self, shard: str, offset: int, length: int) -> list[bytes]:
        return gzip.decompress(
            self._folder.read(f"{shard}.cdx.gz", offset, length)
        ).splitlines()


def _candidate_slice(first_keys: Sequence[bytes], prefix: bytes) -> slice:
    """Return the slice of shards or blocks that may contain lines with this prefix.

    It covers those whose first key has the prefix, plus the preceding one, whose tail may match.
    """
    start = max(bisect_left(first_keys, prefix) - 1, 0)
    return slice(start, bisect_left(first_keys, prefix + b"\xff"))


def _write_shard(
    rows: Iterable[pa.RecordBatch], folder: str, block_lines: int
) -> Iterator[dict]:
    lines = (line for batch in rows for line in batches.as_bytes(batch["line"]))
    block = list(islice(lines, block_lines))
    if not block:
        return
    task_folder = TaskFolder(folder)
    shard = attempt_file_name("index")
    offset = 0
    first_key = _extract_line_key(block[0])
    with task_folder.create(f"{shard}.cdx.gz") as data_file, task_folder.create(
        f"{shard}.idx"
    ) as index_file:
        while block:
            length = data_file.write(
                gzip.compress(b"\n".join(block) + b"\n", 6, mtime=0)
            )
            index_file.write(
                b"%s\t%d\t%d\n" % (_extract_line_key(block[0]), offset, length)
            )
            block, offset = list(islice(lines, block_lines)), offset + length
    yield {"first_key": [first_key], "shard": [shard]}


def _extract_line_key(line: bytes) -> bytes:
    key, page_id, _ = line.split(b" ", 2)
    return b"%s %s " % (key, page_id)
