"""Remove long duplicate substrings within and across documents.

The corpus's suffix array is too large for one task, but is never needed in full. Suffixes that
share their first `min_bytes` have the same anchor, so each anchor's suffixes are sorted
independently, and suffixes with a unique anchor are never extracted. Hashes are used only for
bucketing; matches are found by comparing bytes, so the result is exact.

Texts are processed as UTF-8 bytes, null text is treated as empty, and matches never cross document
boundaries. Occurrences are ordered by id (nulls last), then text hash, then offset. Rows with the
same id and text are duplicates that tie in this order: with `keep_first`, none counts as later
than another. Texts are never truncated, extra columns are preserved regardless of their names,
and empty input returns no rows.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from leadmart.llm import batches, documents
from leadmart.llm.anchors import find_anchor_runs
from leadmart.llm.documents import KEY
from leadmart.llm.suffixes import longest_previous_factors, sort_suffixes
from leadmart.operators.lineage import scratch_table

# Anchors with more suffixes than this are salted across several buckets of about this size.
BUCKET_SUFFIXES = 1 << 17

_RUN_FIELDS = (
    "doc_id long, text_hash long, start int, windows int, anchor long, hits int"
)
_SPAN_FIELDS = "doc_id long, text_hash long, start int, end int, text binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Remove repeated spans and any partial UTF-8 characters left behind, keeping all columns."""
    docs_with_spans = documents.join_results(
        docs, find_repeated_spans(docs, min_bytes, keep_first)
    )
    filter_udf = documents.make_text_udf(_filter_texts, "text string")
    filtered = filter_udf(documents.text_or_empty("doc.text"), "spans")
    return documents.replace_text(docs_with_spans, filtered["text"])


def repeat_report(
    docs: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_removed`, `n_spans` and `kept_sha256` for each row.

    `kept_sha256` is the digest of the bytes that remain after removing repeated spans.
    """
    docs_with_spans = documents.join_results(
        docs, find_repeated_spans(docs, min_bytes, keep_first)
    )
    schema = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    stats = documents.make_text_udf(_compute_report_stats, schema)(
        documents.text_or_empty("doc.text"), "spans"
    )
    return docs_with_spans.select("doc.doc_id", stats.alias("kept")).select(
        "doc_id", "kept.*"
    )


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Return the `KEY` and maximal byte `spans` (`start`, `end`) of each document with repeats.

    A byte is in a span if it lies in a substring of length `min_bytes` that also occurs earlier.
    Without `keep_first`, any other occurrence counts, so the first one is included too.

    Hot anchors are salted across several buckets. Each bucket resolves its local duplicates and
    forwards only its first occurrences, which are compared in the next pass using longer anchors.
    Longer anchors separate near duplicates, while exact duplicates are down to one per bucket.
    """
    texts = documents.select_keyed_texts(docs)
    anchor_bytes = max(min_bytes // 5, 1)
    runs = _find_anchor_runs(
        texts.withColumn("start", lit(0)), min_bytes, anchor_bytes, with_text=False
    )
    segments = _extract_segments(
        texts, _bucket_repeated_runs(runs, bucket_suffixes), min_bytes, keep_first
    )
    factorize = partial(_factorize, min_bytes=min_bytes, keep_first=keep_first)
    span_dfs = []
    while True:
        partitioned = segments.repartition(coalesce("bucket", xxhash64(*KEY)))
        factorized = scratch_table(
            batches.map_partitions(
                partitioned.sortWithinPartitions("bucket"), factorize, _SPAN_FIELDS
            )
        )
        span_dfs.append(factorized.where(isnull("text")))
        first_occurrences = factorized.where(isnotnull("text"))
        if first_occurrences.isEmpty():
            return _merge_spans(reduce(DataFrame.unionByName, span_dfs))
        anchor_bytes = min_bytes - (min_bytes - anchor_bytes) // 3
        runs = _find_anchor_runs(
            first_occurrences, min_bytes, anchor_bytes, with_text=True
        )
        segments = _bucket_repeated_runs(runs, bucket_suffixes)


def _find_anchor_runs(
    texts: DataFrame, min_bytes: int, anchor_bytes: int, with_text: bool
) -> DataFrame:
    def find_partition_runs(rows: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        # With long anchors, almost every window is a separate run with its own copy of the text.
        max_batch_bytes = documents.SLICE_BYTES // (16 if with_text else 1)
        for batch in batches.split_by_text_bytes(rows, max_batch_bytes):
            runs = find_anchor_runs(batch["text"], min_bytes, anchor_bytes)
            columns = runs._asdict() | batches.take(batch, KEY, runs.row)
            columns["start"] = batch["start"].to_numpy()[runs.row] + runs.start
            if with_text:
                ends = runs.start + runs.windows + min_bytes - 1
                columns["text"] = _slice_texts(
                    batch["text"], runs.row, runs.start, ends
                )
            yield columns

    schema = f"{_RUN_FIELDS}, text binary" if with_text else _RUN_FIELDS
    return scratch_table(batches.map_partitions(texts, find_partition_runs, schema))


def _bucket_repeated_runs(runs: DataFrame, bucket_suffixes: int) -> DataFrame:
    """Keep runs whose anchor occurs more than once and assign each a `bucket` of bounded size."""
    repeated_anchors = scratch_table(
        runs.groupBy("anchor")
        .agg(
            count("*").alias("n_rows"),
            F.sum("hits").alias("n_hits"),
            ceil(F.sum("windows") / bucket_suffixes).alias("n_buckets"),
        )
        .where("n_hits > 1")
    )
    salt = pmod(xxhash64(*KEY, "start"), col("n_buckets"))
    return documents.join_skewed(runs, repeated_anchors, "anchor", "inner").select(
        *(name for name in runs.columns if name not in ("anchor", "hits")),
        xxhash64("anchor", salt).alias("bucket"),
        (col("n_buckets") > 1).alias("crowded"),
    )


def _extract_segments(
    texts: DataFrame, runs: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Extract the bytes covered by each run's windows.

    Identical segments are deduplicated within each batch, and only the first keeps its `text`. The
    rest are emitted as spans before the shuffle, so few duplicates reach their anchor's buckets.
    """
    run_struct = struct("start", "windows", "bucket", "crowded")
    runs_by_doc = runs.groupBy(*KEY).agg(collect_set(run_struct).alias("runs"))
    # A sort-merge join orders its rows, so a retried task produces identical batches.
    docs_with_runs = documents.join_results(
        texts.select("doc_id", "text"), runs_by_doc.hint("merge"), how="inner"
    )

    def extract_partition_segments(rows: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches.split_by_text_bytes(rows, 2 * documents.SLICE_BYTES):
            doc_indices = batches.lengths_to_segment_ids(
                batches.list_lengths(batch["runs"])
            )
            starts, windows, buckets, is_hot = batch["runs"].flatten().flatten()
            ends = starts.to_numpy() + windows.to_numpy() + min_bytes - 1
            text = pa.array(
                _slice_texts(batch["text"], doc_indices, starts.to_numpy(), ends),
                pa.binary(),
            )
            columns = {
                "start": starts,
                "bucket": buckets,
                "crowded": is_hot,
                "text": text,
            }
            segments = _sort_by_corpus_order(
                pa.record_batch(batches.take(batch, KEY, doc_indices) | columns)
            )
            first_indices, duplicate_spans = _deduplicate_segments(segments, keep_first)
            yield duplicate_spans
            yield batches.take(segments, segments.schema.names, first_indices)

    schema = f"{_SPAN_FIELDS}, bucket long, crowded boolean"
    return batches.map_partitions(
        docs_with_runs.select(*KEY, "doc.text", "runs"),
        extract_partition_segments,
        schema,
    )


def _factorize(
    rows: Iterator[pa.RecordBatch], min_bytes: int, keep_first: bool
) -> Iterator[dict]:
    """Yield repeated spans (without `text`) and first occurrences for hot anchors (with `text`)."""
    # Spans that are already resolved have a null bucket, so they sort first.
    for batch in rows:
        if n_resolved := batch["bucket"].null_count:
            yield batches.take(batch, (*KEY, "start", "end"), np.arange(n_resolved))
        if n_resolved < len(batch):
            yield from _factorize_buckets(
                chain([batch[n_resolved:]], rows), min_bytes, keep_first
            )


def _factorize_buckets(
    rows: Iterable[pa.RecordBatch], min_bytes: int, keep_first: bool
) -> Iterator[dict]:
    for batch in batches.rebatch_by_group(rows, "bucket"):
        _, bucket_sizes = batches.get_run_bounds(
            batches.is_run_start(batch["bucket"].to_numpy())
        )
        offsets = batches.lengths_to_offsets(bucket_sizes)
        n_suffixes = batches.sum_segments(
            batches.byte_lengths(batch["text"]) - min_bytes + 1, bucket_sizes
        )
        for bucket_slice in batches.slice_by_weight(n_suffixes, BUCKET_SUFFIXES // 4):
            segments = _sort_by_corpus_order(
                batch[offsets[bucket_slice.start] : offsets[bucket_slice.stop]]
            )
            first_indices, duplicate_spans = _deduplicate_segments(segments, keep_first)
            yield duplicate_spans
            yield from _factorize_distinct(
                segments.take(first_indices), min_bytes, keep_first
            )


def _sort_by_corpus_order(segments: pa.RecordBatch) -> pa.RecordBatch:
    return segments.sort_by([(name, "ascending") for name in (*KEY, "start")])


def _deduplicate_segments(
    segments: pa.RecordBatch, keep_first: bool
) -> tuple[np.ndarray, dict]:
    """Return the first row index of each distinct segment, and the spans of exact duplicates."""
    text_ids, _ = batches.dictionary_encode(segments["text"])
    _, first_indices, counts = np.unique(
        text_ids, return_index=True, return_counts=True
    )
    columns = (
        pc.is_null(segments["doc_id"]),
        *(segments[n].fill_null(0) for n in (*KEY, "start")),
    )
    is_new_position = batches.is_run_start(
        *(c.to_numpy(zero_copy_only=False) for c in columns)
    )
    position_rank = np.cumsum(is_new_position)
    is_duplicate = (
        position_rank > position_rank[first_indices][text_ids]
        if keep_first
        else counts[text_ids] > 1
    )
    duplicate_indices = np.flatnonzero(is_duplicate & is_new_position)
    lengths = batches.byte_lengths(segments["text"])[duplicate_indices]
    return first_indices, _spans(
        segments, duplicate_indices, np.zeros_like(duplicate_indices), lengths
    )


def _factorize_distinct(
    segments: pa.RecordBatch, min_bytes: int, keep_first: bool
) -> Iterator[dict]:
    """Yield repeated spans in distinct segments, then first occurrences for hot anchors.

    Segments must be in corpus order, so that suffix indices can be compared as positions.
    """
    lengths = batches.byte_lengths(segments["text"])
    n_suffixes = lengths - min_bytes + 1
    starts = batches.concat_ranges(batches.lengths_to_offsets(lengths)[:-1], n_suffixes)
    order, lcp = sort_suffixes(
        batches.concatenated_bytes(segments["text"]), starts, min_bytes
    )
    has_earlier_match, has_later_match = np.zeros((2, len(order)), bool)
    has_earlier_match[order] = (
        longest_previous_factors(order, lcp, min_bytes) >= min_bytes
    )
    if not keep_first:
        has_later_match[order] = (
            longest_previous_factors(-order, lcp, min_bytes) >= min_bytes
        )

    segment_ids = batches.lengths_to_segment_ids(n_suffixes)
    offsets = batches.concat_ranges(0, n_suffixes)

    def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        run_starts, run_lengths = batches.get_run_bounds(
            batches.is_run_start(segment_ids, mask)
        )
        run_starts, run_lengths = (
            run_starts[mask[run_starts]],
            run_lengths[mask[run_starts]],
        )
        return (
            segment_ids[run_starts],
            offsets[run_starts],
            offsets[run_starts] + run_lengths + min_bytes - 1,
        )

    yield _spans(segments, *mask_to_ranges(has_earlier_match | has_later_match))
    unresolved = mask_to_ranges(
        ~has_earlier_match
        & segments["crowded"].to_numpy(zero_copy_only=False)[segment_ids]
    )
    yield _spans(segments, *unresolved) | {
        "text": _slice_texts(segments["text"], *unresolved)
    }


def _spans(
    segments: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    base_offsets = segments["start"].to_numpy()[rows]
    return batches.take(segments, KEY, rows) | {
        "start": base_offsets + starts,
        "end": base_offsets + ends,
    }


def _slice_texts(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    data = batches.concatenated_bytes(texts).tobytes()
    base_offsets = batches.lengths_to_offsets(batches.byte_lengths(texts))[rows]
    slices = map(
        slice, (base_offsets + starts).tolist(), (base_offsets + ends).tolist()
    )
    return list(map(data.__getitem__, slices))


def _merge_spans(spans: DataFrame) -> DataFrame:
    merge_udf = arrow_udf(_merge_sorted, "array<struct<start: int, end: int>>")
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    return spans.groupBy(*KEY).agg(merge_udf(sorted_spans).alias("spans"))


def _merge_sorted(lists: pa.Array) -> pa.Array:
    starts, ends = (field.to_numpy() for field in lists.flatten().flatten())
    list_ids = batches.lengths_to_segment_ids(batches.list_lengths(lists))
    # Offset each list past the previous one, so a single running maximum works across all lists.
    list_offsets = list_ids << 32
    running_max_end = np.maximum.accumulate(ends + list_offsets)
    first_indices = np.flatnonzero(
        starts + list_offsets > np.append(-1, running_max_end)[:-1]
    )
    merged = pa.StructArray.from_arrays(
        [starts[first_indices], np.maximum.reduceat(ends, first_indices)],
        ["start", "end"],
    )
    sizes = np.bincount(list_ids[first_indices], minlength=len(lists))
    return pa.ListArray.from_arrays(batches.lengths_to_offsets(sizes), merged)


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> Iterator[tuple[int, bytes]]:
    for text, spans in zip(
        batches.as_bytes(texts), span_lists.to_pylist(), strict=True
    ):
        bounds = [
            0,
            *(span[field] for span in spans or () for field in ("start", "end")),
            len(text),
        ]
        chunks = [
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        yield len(chunks) - 1, b"".join(chunks)


def _filter_texts(texts: pa.Array, span_lists: pa.Array) -> dict:
    return {
        "text": [
            text.decode(errors="ignore") for _, text in _remove_spans(texts, span_lists)
        ]
    }


def _compute_report_stats(texts: pa.Array, span_lists: pa.Array) -> dict:
    n_spans, filtered_texts = zip(*_remove_spans(texts, span_lists), strict=True)
    n_bytes = batches.byte_lengths(texts)
    return {
        "n_bytes": n_bytes,
        "n_removed": n_bytes - list(map(len, filtered_texts)),
        "n_spans": n_spans,
        "kept_sha256": [hashlib.sha256(text).hexdigest() for text in filtered_texts],
    }
