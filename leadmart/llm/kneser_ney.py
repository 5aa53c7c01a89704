"""Interpolated modified Kneser-Ney models over UTF-8 bytes, one per language.

Spark counts n-grams across all texts and estimates the model (Chen and Goodman, "An empirical study
of smoothing techniques for language modeling", 1998). N-grams are stored without pruning in sorted
hash arrays. A small model is broadcast to the executors. A large one is sharded by hash range, and
each block of texts fetches only the entries it needs. Both strategies give the same perplexities.

Byte-level models need no vocabulary or word boundaries, so all scripts are handled the same way.
Unlike a word model, a low-order byte model barely memorises documents. Memorisation would give
documents with many near duplicates an artificially low perplexity. Each n-gram is encoded as an
integer with its last byte in the most significant position.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadmart.llm import batches, documents, sharded_counts
from leadmart.llm.sharded_counts import pack, unpack
from leadmart.operators.joins import join_dimension
from leadmart.operators.lineage import scratch_table

ORDER = 4

# Broadcast threshold: up to this many n-grams and as many contexts, at 12 bytes each.
BROADCAST_NGRAMS = 4_000_000

# Start padding and end-of-text marker. Neither byte occurs in valid UTF-8.
START, END = b"\xfe", b"\xff"

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_LEVEL = ("language", "length")

# Length offset that distinguishes a context's backoff weight from an n-gram entry.
_CONTEXT_TAG = 8

TextFilter = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class HashArray:
    """Binary-search lookup table keyed by sorted hashes of (language, length, n-gram)."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "HashArray":
        """Build the lookup from a table with language, length, n-gram and value columns."""
        languages, lengths, ngrams, values = (
            column.to_numpy() for column in rows.columns
        )
        hashes = _entry_hashes(languages, lengths, ngrams)
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], values[sort_indices].astype(np.float32))

    def get(
        self, language: int, length: int, ngrams: np.ndarray, default: float
    ) -> np.ndarray:
        """Return the value for each n-gram, or `default` if it is missing."""
        hashes = _entry_hashes(np.array([language]), np.array([length]), ngrams)
        sort_indices = np.argsort(hashes)
        found, positions = batches.search_sorted_keys(self.hashes, hashes[sort_indices])
        values = np.full(len(ngrams), default)
        values[sort_indices[found]] = self.values[positions]
        return values


@dataclass(frozen=True)
class KneserNeyModel:
    """In-memory model of discounted probabilities (`share`) and backoff weights.

    P(byte | context) = share(n-gram) + backoff(context) * P(byte | shorter context).
    """

    order: int
    entries: HashArray

    def probabilities(self, language: int, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last byte | context) for each full n-gram; uniform for an unknown language."""
        probabilities = np.full(len(ngrams), 1 / 256)
        for length, suffix, context in _iter_suffixes(ngrams, self.order):
            backoff = self.entries.get(language, length + _CONTEXT_TAG, context, 1.0)
            probabilities = (
                self.entries.get(language, length, suffix, 0.0)
                + backoff * probabilities
            )
        return probabilities

    def perplexities(self, texts: pa.Array, languages: pa.Array) -> np.ndarray:
        """Return each text's per-byte perplexity under its language's model, including `END`."""
        perplexities = np.empty(len(texts))
        for language, row_indices, ngrams in _ngrams_by_language(
            texts, languages, self.order
        ):
            ngram_indices, unique_ngrams = batches.dictionary_encode(pa.array(ngrams))
            losses = -np.log(self.probabilities(language, unique_ngrams.to_numpy()))[
                ngram_indices
            ]
            sizes = batches.byte_lengths(texts)[row_indices] + 1
            perplexities[row_indices] = np.exp(
                batches.sum_segments(losses, sizes) / sizes
            )
        return perplexities


MetricsFunction = Callable[[KneserNeyModel, pa.Array, pa.Array], dict]


@dataclass(frozen=True)
class StoredModel:
    """A full model stored as a DataFrame of (language, length, n-gram, value) entries.

    Each value is either a discounted probability or a backoff weight.
    """

    order: int
    entries: DataFrame
    n_ngrams: int

    def collect(self) -> KneserNeyModel:
        """Collect the model to the driver. It must fit in driver memory."""
        return KneserNeyModel(self.order, HashArray.of(self.entries.toArrow()))

    def apply(
        self,
        texts_df: DataFrame,
        metrics_fn: MetricsFunction,
        metrics_schema: str,
        broadcast_threshold: int = BROADCAST_NGRAMS,
    ) -> DataFrame:
        """Replace `text` with the output of `metrics_fn` and materialise the result.

        `metrics_fn(model, text, language)` must return the fields in `metrics_schema`.
        `broadcast_threshold`, in n-grams, chooses between broadcast and sharded lookups and does
        not affect the results.
        """
        if self.n_ngrams > broadcast_threshold:
            return scratch_table(
                _apply_sharded(self, texts_df, metrics_fn, metrics_schema)
            )
        broadcast_model = texts_df.sparkSession.sparkContext.broadcast(self.collect())
        metrics_udf = documents.make_text_udf(
            lambda *columns: metrics_fn(broadcast_model.value, *columns), metrics_schema
        )
        scored_df = texts_df.withColumn("measures", metrics_udf("text", "language"))
        result_df = scratch_table(
            scored_df.select(*texts_df.drop("text").columns, "measures.*")
        )
        broadcast_model.unpersist()
        return result_df


def train_model(
    texts_df: DataFrame, order: int = ORDER, learn_from: TextFilter | None = None
) -> StoredModel:
    """Train a model on the `text` and `language` (64-bit key) columns; neither may be null.

    `learn_from` optionally filters the texts in the same Python worker that counts their n-grams.
    """
    if not 1 <= order <= 7:
        raise ValueError(
            "An n-gram must fit a 64-bit number, so the order must be from 1 to 7."
        )
    counts_df = scratch_table(_adjusted_counts(texts_df, order, learn_from))
    context = col("gram") % expr("shiftleft(1L, 8 * (length - 1))")
    discount = element_at("discounts", least("count", lit(3)).cast("int"))
    context_window = Window.partitionBy(*_LEVEL, "context")
    entries_df = scratch_table(
        join_dimension(counts_df, scratch_table(_estimate_discounts(counts_df)), _LEVEL)
        .withColumn("context", context)
        .withColumn(
            "share", (col("count") - discount) / F.sum("count").over(context_window)
        )
        .select(*_LEVEL, "gram", "context", "share")
    )
    backoffs_df = entries_df.groupBy(*_LEVEL, "context").agg(1 - F.sum("share"))
    backoffs_df = backoffs_df.withColumn("length", col("length") + _CONTEXT_TAG)
    return StoredModel(
        order, entries_df.drop("context").union(backoffs_df), entries_df.count()
    )


def _apply_sharded(
    model: StoredModel,
    texts_df: DataFrame,
    metrics_fn: MetricsFunction,
    metrics_schema: str,
) -> DataFrame:
    """Score texts against a sharded model, requesting each distinct n-gram only once per block."""
    order = model.order
    serialize = partial(_serialize_blocks, order=order)
    blocks_df = batches.map_partitions(texts_df, serialize, "rows binary, n_keys long")
    blocks_df = scratch_table(
        blocks_df.withColumn("block", monotonically_increasing_id())
    )
    n_blocks, n_keys = blocks_df.agg(F.count("*"), F.sum("n_keys")).fillna(0).first()
    n_shards = max(
        math.ceil((n_keys + 2 * model.n_ngrams) / sharded_counts.KEYS_PER_SHARD),
        texts_df.sparkSession.sparkContext.defaultParallelism,
    )
    output_schema = StructType(
        [*texts_df.drop("text").schema, *StructType.fromDDL(metrics_schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def group_by_shard(df: DataFrame, shard_fn: Callable) -> GroupedData:
        shard_fn = partial(shard_fn, n_shards=n_shards)
        sharded_df = batches.map_partitions(df, shard_fn, sharded_counts.REQUEST_FIELDS)
        return sharded_df.repartition(n_shards, "shard").groupBy("shard")

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartition(max(n_blocks, 1), "block").groupBy("block")

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        batch = _deserialize_block(block["rows"][0])
        values = (
            sharded_counts.decode_totals(responses).astype(np.uint32).view(np.float32)
        )
        found = ~np.isnan(values)
        block_model = KneserNeyModel(
            order, HashArray(_required_hashes(batch, order)[found], values[found])
        )
        columns = dict(zip(batch.column_names, batch.columns, strict=True))
        metrics = metrics_fn(block_model, batch["text"], batch["language"])
        return pa.table(batches.to_record_batch(columns | metrics, arrow_schema))

    responses_df = scratch_table(
        group_by_shard(blocks_df, partial(_build_lookup_requests, order=order))
        .cogroup(group_by_shard(model.entries, _shard_entries))
        .applyInArrow(_lookup_shard, "block long, shard int, totals binary")
    )
    return (
        group_by_block(blocks_df)
        .cogroup(group_by_block(responses_df))
        .applyInArrow(score_block, output_schema)
    )


def _serialize_blocks(rows: Iterable[pa.RecordBatch], order: int) -> Iterator[dict]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches.split_by_text_bytes(rows, 2 * documents.SLICE_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        n_keys = len(_required_hashes(batch, order))
        yield {"rows": [sink.getvalue().to_pybytes()], "n_keys": [n_keys]}


def _deserialize_block(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_py()).read_next_batch()


def _required_hashes(rows: pa.RecordBatch, order: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the model entries needed to score the texts."""
    hash_arrays = []
    for language, _, ngrams in _ngrams_by_language(
        rows["text"], rows["language"], order
    ):
        for length, suffix, context in _iter_suffixes(
            pc.unique(ngrams).to_numpy(), order
        ):
            for tag, keys in ((length, suffix), (length + _CONTEXT_TAG, context)):
                hash_arrays.append(
                    _entry_hashes(np.array([language]), np.array([tag]), keys)
                )
    hashes = np.sort(np.concatenate(hash_arrays))
    return hashes[batches.is_run_start(hashes)]


def _build_lookup_requests(
    blocks: Iterable[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[dict]:
    for batch in blocks:
        for block_id, payload in zip(
            batch["block"].to_pylist(), batch["rows"], strict=True
        ):
            hashes = _required_hashes(_deserialize_block(payload), order)
            yield sharded_counts.build_requests(
                block_id, hashes, np.zeros(len(hashes), bool), n_shards
            )


def _shard_entries(entries: Iterable[pa.RecordBatch], n_shards: int) -> Iterator[dict]:
    """Shard model entries using the request format, storing their float32 bits as the counts."""
    for batch in entries:
        lookup = HashArray.of(pa.table(batch))
        yield sharded_counts.build_requests(
            0, lookup.hashes, lookup.values.view(np.uint32), n_shards
        )


def _lookup_shard(asked: pa.Table, entries: pa.Table) -> pa.Table:
    """Return each request's values as packed float32 bits, with NaN for keys not in the model."""
    empty = np.empty(0, np.uint64)
    key_arrays = (np.cumsum(unpack(deltas)) for deltas in entries["keys"].to_pylist())
    hashes = np.concatenate([empty, *key_arrays])
    value_bits = np.concatenate([empty, *map(unpack, entries["counts"].to_pylist())])
    sort_indices = np.argsort(hashes)
    hashes, value_bits = hashes[sort_indices], value_bits[sort_indices]

    def lookup_values(deltas: bytes) -> bytes:
        found, positions = batches.search_sorted_keys(hashes, np.cumsum(unpack(deltas)))
        values = np.full(len(found), np.nan, np.float32).view(np.uint32)
        values[found] = value_bits[positions]
        return pack(values)

    responses = pa.array(map(lookup_values, asked["keys"].to_pylist()), pa.binary())
    return pa.table(
        {"block": asked["block"], "shard": asked["shard"], "totals": responses}
    )


def _iter_suffixes(
    ngrams: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, suffixes, contexts) for each suffix length from 1 to `order`.

    A context is the suffix without its last byte.
    """
    for length in range(1, order + 1):
        suffix = ngrams >> 8 * (order - length)
        yield length, suffix, suffix % 256 ** (length - 1)


def _adjusted_counts(
    texts_df: DataFrame, order: int, learn_from: TextFilter | None
) -> DataFrame:
    """Compute raw counts for the highest order and continuation counts for lower orders.

    A continuation count is the number of distinct bytes that precede an n-gram.
    """
    schema = "language long, gram long, occurrences long"
    count_fn = partial(_count_ngrams, order=order, learn_from=learn_from)
    partial_counts_df = batches.map_partitions(
        texts_df.select("text", "language"), count_fn, schema
    )
    raw_counts_df = partial_counts_df.groupBy("language", "gram").agg(
        F.sum("occurrences").alias("count")
    )
    level_df = scratch_table(raw_counts_df)
    level_dfs = []
    for length in range(order, 0, -1):
        level_dfs.append(level_df.withColumn("length", lit(length)))
        level_df = level_df.groupBy(
            "language", shiftright("gram", 8).alias("gram")
        ).count()
    return reduce(DataFrame.unionByName, level_dfs)


def _estimate_discounts(counts_df: DataFrame) -> DataFrame:
    count_of_counts = {count: count_if(col("count") == count) for count in (1, 2, 3, 4)}
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    estimates = {
        k: k - (k + 1) * scale * try_divide(count_of_counts[k + 1], count_of_counts[k])
        for k in (1, 2, 3)
    }
    is_valid = reduce(
        lambda a, b: a & b, ((d > 0) & (d < k) for k, d in estimates.items())
    )
    discounts = when(is_valid, array(*estimates.values())).otherwise(
        lit(list(FALLBACK_DISCOUNTS))
    )
    return counts_df.groupBy(*_LEVEL).agg(discounts.alias("discounts"))


def _count_ngrams(
    rows: Iterable[pa.RecordBatch], order: int, learn_from: TextFilter | None
) -> Iterator[dict]:
    for batch in batches.split_by_text_bytes(rows, 2 * documents.SLICE_BYTES):
        if learn_from:
            batch = batch.filter(learn_from(batch["text"]))
        for language, _, ngrams in _ngrams_by_language(
            batch["text"], batch["language"], order
        ):
            ngrams.sort()
            run_starts, counts = batches.get_run_bounds(batches.is_run_start(ngrams))
            languages = np.full(len(run_starts), language)
            yield {
                "language": languages,
                "gram": ngrams[run_starts],
                "occurrences": counts,
            }


def _ngrams_by_language(
    texts: pa.Array, languages: pa.Array, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (language, row indices, n-grams), with an n-gram ending at each byte and end marker."""
    language_keys = languages.to_numpy()
    for language in np.unique(language_keys).tolist():
        row_indices = np.flatnonzero(language_keys == language)
        language_texts = texts.take(row_indices).cast(pa.binary())
        data = batches.concatenated_bytes(
            pc.binary_join_element_wise(START * (order - 1), language_texts, END, b"")
        )
        windows = batches.eight_byte_windows(data)[: len(data) - order + 1].view(
            np.int64
        )
        windows &= 256**order - 1
        yield language, row_indices, windows[data[order - 1 :] != START[0]]


def _entry_hashes(
    languages: np.ndarray, lengths: np.ndarray, ngrams: np.ndarray
) -> np.ndarray:
    tagged_ngrams = ngrams | lengths.astype(np.int64) << 56
    return batches.hash_pairs(languages.view(np.uint64), tagged_ngrams.view(np.uint64))
