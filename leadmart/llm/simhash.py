"""Group near-duplicate documents by their 64-bit SimHash fingerprints.

Null text is treated as empty. Text with no words has fingerprint zero and is matched like any
other. Rows with duplicate or null ids are fingerprinted individually, and empty input returns no
rows. Texts are never truncated, and extra columns are preserved regardless of their names.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, xxhash64

from leadmart.functions.text import ColumnOrName
from leadmart.llm import batches, documents
from leadmart.llm.documents import KEY
from leadmart.llm.hamming_trie import find_component_roots
from leadmart.operators.graphs import connected_components
from leadmart.operators.joins import join_dimension
from leadmart.operators.lineage import scratch_table

HASH_SEED = 42

# Buckets with more distinct fingerprints than this are split further.
MAX_BUCKET = 1 << 14

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
)


def fingerprint(text: ColumnOrName = "text", shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Text is tokenized on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates. Text with fewer than
    `shingle_words` words forms a single shingle.
    """
    simhash_udf = documents.make_text_udf(
        partial(_compute_fingerprints, size=shingle_words), "bits long"
    )
    return simhash_udf(documents.text_or_empty(text))["bits"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return the `KEY`, `fingerprint`, `component_id` and `is_first` flag for each row.

    Groups are the connected components of documents whose fingerprints are within Hamming distance
    `max_distance`. `component_id` is the group's smallest id, or null if all its ids are null.
    Among rows with that id, `is_first` marks those with the smallest text hash.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    rows = scratch_table(
        documents.select_keyed_texts(docs).select(*KEY, fingerprint_col)
    )
    sort_key = struct(isnull("doc_id").alias("no_id"), *KEY)
    fingerprint_groups = scratch_table(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_rows")
        )
    )
    edges = build_near_duplicate_edges(
        fingerprint_groups.select("fingerprint"), max_distance, max_bucket
    )
    fingerprint_groups = scratch_table(
        _select_component_representatives(
            fingerprint_groups, connected_components(edges)
        )
    )
    return documents.join_skewed(
        rows, fingerprint_groups, "fingerprint", "inner"
    ).select(
        *KEY,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the first document of each group with all its columns, deduplicating repeated rows."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = documents.join_results(
        docs, groups.where("is_first").select(*KEY).distinct(), how="inner"
    )
    return documents.deduplicate_docs(representatives).select("doc.*")


def build_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Build edges (`a`, `b`) between distinct fingerprints that are near duplicates.

    The edges yield the same connected components as the full set of near-duplicate pairs.

    When the bits are split into `max_distance + 1` parts, such a pair matches on at least one part.
    Each fingerprint is therefore assigned to one bucket per part, and each bucket runs a trie
    self-join. The same holds for a bucket's unmasked bits, so an oversized bucket can be split
    again without losing pairs. Each bucket emits at most one edge per member.
    """
    # With at most `max_distance` unmasked bits, a bucket can't be split again or exceed this size.
    max_bucket = max(max_bucket, 2**max_distance)
    split_buckets = partial(_split_buckets, n_parts=max_distance + 1)
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    edge_dfs = []
    while True:
        members = batches.map_partitions(
            pending, split_buckets, "fingerprint long, mask long"
        )
        bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        members = members.withColumn("bucket", bucket)
        oversized_buckets = scratch_table(
            members.groupBy("bucket")
            .count()
            .where(col("count") > max_bucket)
            .select("bucket")
        )
        within_limit = join_dimension(
            members, oversized_buckets, ["bucket"], "left_anti"
        ).select("bucket", "fingerprint")
        edge_dfs.append(
            batches.map_partitions(
                within_limit.repartition("bucket").sortWithinPartitions("bucket"),
                partial(_link_buckets, max_distance=max_distance),
                "a long, b long",
            )
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs).distinct()
        pending = scratch_table(
            join_dimension(members, oversized_buckets, ["bucket"], "left_semi")
            .drop("bucket")
            .distinct()
        )


def _select_component_representatives(
    fingerprint_groups: DataFrame, components: DataFrame
) -> DataFrame:
    labels = components.select(col("node").alias("fingerprint"), "component")
    labelled = scratch_table(fingerprint_groups.join(labels, "fingerprint", "left"))
    connected = labelled.where(isnotnull("component"))
    representatives = scratch_table(
        connected.groupBy("component").agg(
            F.min("first").alias("first"), count("*").alias("n_rows")
        )
    )
    members = connected.select(
        "component", "fingerprint", col("n_rows").alias("own_rows")
    )
    joined = documents.join_skewed(members, representatives, "component", "inner")
    singletons = labelled.where(isnull("component")).select(
        "fingerprint", "first", "n_rows"
    )
    return singletons.union(joined.select("fingerprint", "first", "own_rows"))


def _compute_fingerprints(texts: pa.Array, size: int) -> dict:
    words = batches.split_words(pc.ascii_lower(texts))
    n_words = batches.list_lengths(words)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    shingle_starts = batches.concat_ranges(
        batches.lengths_to_offsets(n_words)[:-1], n_shingles
    )
    shingle_ends = shingle_starts + np.repeat(np.minimum(n_words, size), n_shingles)

    word_buffer = batches.concatenated_bytes(
        pc.binary_join_element_wise(words.values, "", " ")
    ).tobytes()
    word_offsets = batches.lengths_to_offsets(batches.byte_lengths(words.values) + 1)
    slices = map(
        slice,
        word_offsets[shingle_starts].tolist(),
        (word_offsets[shingle_ends] - 1).tolist(),
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(word_buffer.__getitem__, slices), repeat(HASH_SEED)
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(shingle_starts)).view(np.uint8).reshape(-1, 8)
    )

    bin_offsets = batches.lengths_to_segment_ids(n_shingles) * 256
    bit_counts = np.hstack(
        [
            np.bincount(bin_offsets + column, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for column in hash_bytes.T
        ]
    )
    majority_bits = 2 * bit_counts > n_shingles[:, None]
    return {
        "bits": np.packbits(majority_bits, 1, bitorder="little").view("<i8").ravel()
    }


def _split_buckets(rows: Iterable[pa.RecordBatch], n_parts: int) -> Iterator[dict]:
    """Emit each fingerprint once per part of its unmasked bits, adding that part to its mask."""
    for batch in rows:
        masks, mask_indices = np.unique(batch["mask"].to_numpy(), return_inverse=True)
        unmasked_bits = [
            [1 << bit for bit in range(64) if ~mask >> bit & 1]
            for mask in masks.tolist()
        ]
        for part in range(n_parts):
            part_masks = np.array(
                [sum(bits[part::n_parts]) for bits in unmasked_bits], np.uint64
            )
            extended_masks = masks | part_masks.view(np.int64)
            yield {
                "fingerprint": batch["fingerprint"],
                "mask": extended_masks[mask_indices],
            }


def _link_buckets(rows: Iterable[pa.RecordBatch], max_distance: int) -> Iterator[dict]:
    for batch in batches.rebatch_by_group(rows, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        fingerprints = fingerprints[np.lexsort([fingerprints.view(np.uint64), buckets])]
        is_distinct = batches.is_run_start(buckets, fingerprints)
        fingerprints = fingerprints[is_distinct]
        _, bucket_sizes = batches.get_run_bounds(
            batches.is_run_start(buckets[is_distinct])
        )
        roots = fingerprints[
            find_component_roots(
                fingerprints.view(np.uint64), bucket_sizes, max_distance
            )
        ]
        yield {
            "a": roots[roots != fingerprints],
            "b": fingerprints[roots != fingerprints],
        }
