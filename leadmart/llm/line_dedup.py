"""Remove boilerplate lines that repeat across many documents, such as menus and footers.

Only line hashes are sorted. The result is joined back to each document as a compressed bitmap.

Texts are split on `\\n`; a null or empty text is one empty line. Lines are compared by a normalized
key: the line with ASCII whitespace trimmed and A-Z lowercased. Blank lines are always kept.
Documents are ordered by id (nulls last), then by text hash. Rows with the same id and text count as
one document and all get the same result. Texts are never truncated, extra columns pass through
regardless of their names, and empty input returns no rows.
"""

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    bool_or,
    col,
    collect_set,
    count_distinct,
    isnull,
    struct,
)

from leadmart.llm import batches, documents
from leadmart.llm.documents import KEY
from leadmart.operators.joins import join_dimension
from leadmart.operators.lineage import scratch_table

_HASH = ("hash_high", "hash_low")
_OCCURRENCE_FIELDS = (
    "hash_high long, hash_low long, doc_id long, text_hash long, line_no int"
)


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    keep_first: bool = True,
    min_chars: int = 1,
    drop_blank: bool = False,
) -> DataFrame:
    """Remove the lines that `build_keep_bitmaps` marks as dropped, preserving all columns.

    If `drop_blank` is set, also drop documents whose remaining text is empty or only whitespace.
    """
    joined = documents.join_results(
        docs, build_keep_bitmaps(docs, min_documents, keep_first, min_chars)
    )
    # Mark the UDF nondeterministic so Spark does not inline it into the filter and run it twice.
    filter_udf = documents.make_text_udf(
        _filter_texts, "text string"
    ).asNondeterministic()
    filtered_text = filter_udf(documents.text_or_empty("doc.text"), "keep_bitmap")[
        "text"
    ]
    filtered_docs = joined.select("doc", filtered_text.alias("kept"))
    if drop_blank:
        filtered_docs = filtered_docs.where(col("kept").rlike(r"\S"))
    return documents.replace_text(filtered_docs, col("kept"))


def line_report(
    docs: DataFrame,
    min_documents: int = 10,
    keep_first: bool = True,
    min_chars: int = 1,
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_dropped` and `kept_sha256` (filtered text digest) per row."""
    joined = documents.join_results(
        docs, build_keep_bitmaps(docs, min_documents, keep_first, min_chars)
    )
    stats_udf = documents.make_text_udf(
        _compute_report_stats, "n_lines long, n_dropped long, kept_sha256 string"
    )
    stats = stats_udf(documents.text_or_empty("doc.text"), "keep_bitmap")
    return joined.select("doc.doc_id", stats.alias("kept")).select("doc_id", "kept.*")


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    keep_first: bool = True,
    min_chars: int = 1,
) -> DataFrame:
    """Return `KEY` and `keep_bitmap` for each document with lines to drop; see `decode_bitmap`.

    If a normalized line has at least `min_chars` characters and appears in at least `min_documents`
    documents, every occurrence is dropped, except the first in the corpus when `keep_first` is set.

    Rows are range-partitioned by 128-bit hash, document and line number, so a hot key is spread
    across as many tasks as needed to avoid skew.
    """
    hash_lines = partial(_hash_lines, min_chars=max(min_chars, 1))
    hashes = batches.map_partitions(
        documents.select_keyed_texts(docs), hash_lines, _OCCURRENCE_FIELDS
    )
    sort_cols = [*_HASH, asc_nulls_last("doc_id"), "text_hash", "line_no"]
    scan_runs = partial(_scan_runs, min_documents=min_documents, keep_first=keep_first)
    scanned = scratch_table(
        batches.map_partitions(
            hashes.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
            scan_runs,
            f"{_OCCURRENCE_FIELDS}, frequent boolean, undecided boolean",
        )
    )
    boundary_drops = _resolve_boundary_runs(
        scanned.where("undecided"), min_documents, keep_first
    )
    dropped = (
        scanned.where("NOT undecided")
        .select(*KEY, "line_no")
        .unionByName(boundary_drops)
    )
    encode_udf = arrow_udf(_encode_bitmaps, "binary")
    return dropped.groupBy(*KEY).agg(
        encode_udf(collect_set("line_no")).alias("keep_bitmap")
    )


def decode_bitmap(bitmap: bytes | None, n_lines: int) -> np.ndarray:
    """Decode a bitmap into a boolean mask of the lines to keep.

    The bitmap holds zlib-compressed bits up to the last dropped line. `None` keeps every line.
    """
    keep_mask = np.ones(n_lines, bool)
    if bitmap is not None:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:n_lines]
        keep_mask[: len(bits)] = bits
    return keep_mask


def _hash_lines(rows: Iterable[pa.RecordBatch], min_chars: int) -> Iterator[dict]:
    for batch in batches.split_by_text_bytes(rows, documents.SLICE_BYTES):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        n_lines = batches.list_lengths(lines)
        keys = pc.ascii_trim_whitespace(lines.values)
        eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        digests = b"".join(
            map(xxhash.xxh3_128_digest, batches.as_bytes(keys)[eligible_idx])
        )
        hash_halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
        yield batches.take(
            batch, KEY, batches.lengths_to_segment_ids(n_lines)[eligible_idx]
        ) | {
            "hash_high": hash_halves[:, 0],
            "hash_low": hash_halves[:, 1],
            "line_no": batches.concat_ranges(0, n_lines)[eligible_idx],
        }


def _scan_runs(
    rows: Iterable[pa.RecordBatch], min_documents: int, keep_first: bool
) -> Iterator[dict]:
    """Scan sorted line hashes and yield the lines to drop.

    Each run of equal hashes starts with its first occurrence. A run at a batch boundary may extend
    into another batch, so its first occurrence is yielded as `undecided`. Its other lines are
    `undecided` only if the run has fewer than `min_documents` documents in this batch.
    """
    for batch in rows:
        hashes = [batch[name].to_numpy() for name in _HASH]
        doc_ids = batch["doc_id"]
        doc_keys = doc_ids.fill_null(0).to_numpy(), doc_ids.is_null().to_numpy(
            zero_copy_only=False
        )
        is_new_hash = batches.is_run_start(*hashes)
        _, lengths = batches.get_run_bounds(is_new_hash)
        is_new_doc = batches.is_run_start(
            *hashes, *doc_keys, batch["text_hash"].to_numpy()
        )
        is_frequent = np.repeat(
            batches.sum_segments(is_new_doc, lengths) >= min_documents, lengths
        )

        occurrence_ids = np.cumsum(
            is_new_doc | batches.is_run_start(batch["line_no"].to_numpy())
        )
        is_first = occurrence_ids == np.repeat(occurrence_ids[is_new_hash], lengths)
        run_ids = batches.lengths_to_segment_ids(lengths)
        is_undecided = ((run_ids == 0) | (run_ids == run_ids[-1])) & (
            is_first | ~is_frequent
        )
        is_dropped = is_frequent & ~(keep_first & is_first)
        indices = np.flatnonzero(
            batches.is_run_start(occurrence_ids) & (is_undecided | is_dropped)
        )
        yield batches.take(batch, batch.schema.names, indices) | {
            "frequent": is_frequent[indices],
            "undecided": is_undecided[indices],
        }


def _resolve_boundary_runs(
    undecided: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    position = struct(isnull("doc_id").alias("no_id"), *KEY, "line_no")
    n_documents = count_distinct(struct(*KEY))
    frequent_hashes = (
        undecided.groupBy(*_HASH)
        .agg(
            (bool_or("frequent") | (n_documents >= min_documents)).alias("is_frequent"),
            F.min(position).alias("first"),
        )
        .where("is_frequent")
    )
    dropped = join_dimension(undecided, frequent_hashes, _HASH, "inner")
    if keep_first:
        dropped = dropped.where(position != col("first"))
    return dropped.select(*KEY, "line_no")


def _encode_bitmaps(dropped: pa.Array) -> pa.Array:
    bitmaps = []
    for line_numbers in dropped.to_numpy(zero_copy_only=False):
        drop_mask = np.zeros(line_numbers.max() + 1, bool)
        drop_mask[line_numbers] = True
        bitmaps.append(zlib.compress(~np.packbits(drop_mask), wbits=9))
    return pa.array(bitmaps, pa.binary())


def _apply_bitmaps(
    texts: pa.Array, bitmaps: pa.Array
) -> Iterator[tuple[int, int, bytes]]:
    for text, bitmap in zip(
        batches.as_bytes(texts), batches.as_bytes(bitmaps), strict=True
    ):
        if bitmap is None:
            yield text.count(b"\n") + 1, 0, text
        else:
            lines = text.split(b"\n")
            kept_lines = list(compress(lines, decode_bitmap(bitmap, len(lines))))
            yield len(lines), len(lines) - len(kept_lines), b"\n".join(kept_lines)


def _filter_texts(texts: pa.Array, bitmaps: pa.Array) -> dict:
    return {
        "text": [
            filtered_text for _, _, filtered_text in _apply_bitmaps(texts, bitmaps)
        ]
    }


def _compute_report_stats(texts: pa.Array, bitmaps: pa.Array) -> dict:
    n_lines, n_dropped, filtered_texts = zip(
        *_apply_bitmaps(texts, bitmaps), strict=True
    )
    digests = [hashlib.sha256(text).hexdigest() for text in filtered_texts]
    return {"n_lines": n_lines, "n_dropped": n_dropped, "kept_sha256": digests}
