"""Score documents with an unpruned word n-gram model trained on the corpus itself.

The model grows with the corpus and is never collected on one node. Documents are tokenized once
into blocks. Each block fetches corpus-wide counts for only the n-grams it contains, builds the part
of the backoff automaton reachable from its texts, and uses that to score them.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from leadmart.llm import batches, documents, sharded_counts
from leadmart.llm.backoff_automaton import END, BackoffAutomaton, NGrams
from leadmart.llm.documents import KEY
from leadmart.llm.sharded_counts import pack, unpack
from leadmart.operators.lineage import scratch_table

BLOCK_BYTES = 3 << 20

# Additive smoothing for the unigram model, applied to every training token and one unknown token.
PSEUDO_COUNT = 0.5

_BLOCK_FIELDS = (
    "doc_id array<long>, text_hash array<long>, held_out array<boolean>, lengths array<long>,"
    " vocabulary binary, tokens binary, n_tokens long, n_training long"
)


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every row with a model trained on the rows where `held_out` is not true.

    Texts are split on ASCII whitespace with A-Z lowercased, and one end token is appended. N-grams
    are identified by 64-bit hashes. The output has each row's `KEY` and `held_out`, plus:

    - `n_tokens` and `n_known`: the token count, and how many of those tokens occur in training;
    - `train_tokens`: the number of tokens in the training set;
    - `base_score` and `score`: the row's log10 probability under the unigram and n-gram models.

    A null or empty text has only the end token. Every row is counted and scored, including null ids
    and duplicates. With no training rows, every token is unknown and scores 0. Texts are never
    truncated, extra columns are ignored, and empty input returns no rows.
    """
    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = documents.select_keyed_texts(docs, held_out.alias("held_out"))
    blocks = batches.map_partitions(
        texts, partial(_tokenize, limit=block_bytes), _BLOCK_FIELDS
    )
    blocks = scratch_table(blocks.withColumn("block", monotonically_increasing_id()))
    corpus_stats = blocks.agg(F.count("*"), F.sum("n_tokens"), F.sum("n_training"))
    n_blocks, n_tokens, n_training = corpus_stats.fillna(0).first()

    n_shards = max(
        math.ceil(n_tokens / sharded_counts.KEYS_PER_SHARD),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    ngram_counts = [
        _count_ngrams(blocks, length, n_shards) for length in range(1, order + 1)
    ]
    (vocab_size,) = ngram_counts[0].agg(F.sum("n_counted")).fillna(0).first()

    def score_group(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(block, counts, order, n_training, vocab_size)

    def group_by_block(rows: DataFrame) -> GroupedData:
        return rows.repartition(max(n_blocks, 1), "block").groupBy("block")

    return (
        group_by_block(blocks)
        .cogroup(group_by_block(reduce(DataFrame.unionByName, ngram_counts)))
        .applyInArrow(
            score_group,
            "doc_id long, text_hash long, held_out boolean, n_tokens long, n_known long,"
            " train_tokens long, base_score double, score double",
        )
    )


class _Block:
    """The token stream for a block of documents, deserialized from a single row."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.lengths = row["lengths"][0].values.to_numpy()
        self.held_out = row["held_out"][0].values.to_numpy(zero_copy_only=False)
        self.tokens = unpack(row["tokens"][0].as_py()).astype(np.int32)
        self._vocabulary = unpack(row["vocabulary"][0].as_py())

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and hashes of the n-grams for n = 1, 2, ...

        An n-gram may start at the previous text's end token, but no earlier. The stream wraps
        around, so the first text is also preceded by an end token.
        """
        position_in_text = batches.concat_ranges(0, self.lengths)
        hashes = token_hashes = self._vocabulary[self.tokens]
        for length in count(1):
            if length > 1:
                hashes = batches.hash_pairs(np.roll(hashes, 1), token_hashes)
            end_positions = np.flatnonzero(position_in_text >= length - 2)
            yield end_positions, hashes[end_positions]


def _tokenize(rows: Iterable[pa.RecordBatch], limit: int) -> Iterator[dict]:
    for batch in batches.split_by_text_bytes(rows, limit):
        words = batches.split_words(pc.ascii_lower(batch["text"]))
        word_ids, distinct_words = batches.dictionary_encode(words.values)
        vocabulary = [b"\n", *batches.as_bytes(distinct_words)]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        lengths = batches.list_lengths(words) + 1
        doc_columns = {name: batch[name] for name in (*KEY, "held_out")} | {
            "lengths": lengths
        }
        yield {
            **{
                name: pa.ListArray.from_arrays([0, len(batch)], values)
                for name, values in doc_columns.items()
            },
            "vocabulary": [pack(hashes)],
            "tokens": [
                pack(np.insert(word_ids + 1, words.offsets.to_numpy()[1:], END))
            ],
            "n_tokens": [lengths.sum()],
            "n_training": [
                lengths[~batch["held_out"].to_numpy(zero_copy_only=False)].sum()
            ],
        }


def _count_ngrams(blocks: DataFrame, length: int, n_shards: int) -> DataFrame:
    """Count the n-grams of one length. Lengths are processed one at a time to limit disk usage."""

    def generate_requests(rows: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in rows:
            for row_idx, block_id in enumerate(batch["block"].to_pylist()):
                block = _Block(batch.slice(row_idx, 1))
                end_positions, hashes = next(islice(block.ngrams(), length - 1, None))
                is_training = np.repeat(~block.held_out, block.lengths)[end_positions]
                yield sharded_counts.build_requests(
                    block_id, hashes, is_training, n_shards
                )

    requests = batches.map_partitions(
        blocks.drop(*KEY), generate_requests, sharded_counts.REQUEST_FIELDS
    )
    responses = sharded_counts.aggregate_requests(requests, n_shards)
    return scratch_table(responses.withColumn("length", lit(length)))


def _score_block(
    row: pa.Table, responses: pa.Table, order: int, n_training: int, vocab_size: int
) -> pa.Table:
    block, levels = _Block(row), []
    lower_order_ids = np.zeros(len(block.tokens), np.int32)
    for length, (end_positions, hashes) in enumerate(islice(block.ngrams(), order), 1):
        sort_idx = np.argsort(hashes)
        is_new_ngram = batches.is_run_start(hashes[sort_idx])
        distinct_ends = end_positions[sort_idx[is_new_ngram]]
        counts = sharded_counts.decode_totals(
            responses.filter(pc.equal(responses["length"], length))
        )
        levels.append(
            NGrams(
                block.tokens[distinct_ends],
                lower_order_ids[distinct_ends - 1],
                lower_order_ids[distinct_ends],
                counts,
            )
        )
        lower_order_ids[end_positions[sort_idx]] = np.cumsum(is_new_ngram) - 1

    unigrams = levels[0]
    probabilities = (unigrams.count + PSEUDO_COUNT) / (
        n_training + PSEUDO_COUNT * (vocab_size + 1)
    )
    unigram_ids = np.argsort(unigrams.token)[block.tokens]
    log_probs = BackoffAutomaton(levels, probabilities).log_probabilities(block.tokens)
    return pa.table(
        {
            **{name: row[name][0].values for name in (*KEY, "held_out")},
            "n_tokens": block.lengths,
            "n_known": batches.sum_segments(
                (unigrams.count > 0)[unigram_ids], block.lengths
            ),
            "train_tokens": np.full(len(block.lengths), n_training),
            "base_score": batches.sum_segments(
                np.log10(probabilities)[unigram_ids], block.lengths
            ),
            "score": batches.sum_segments(log_probs, block.lengths),
        }
    )
