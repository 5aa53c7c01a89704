"""Find and remove training documents that contain benchmark test items.

Items are indexed with BM25. Each document passage is a query that retrieves every item meeting the
score threshold. Verbatim quotations may score lower, so each item's quotation-length n-grams are
also indexed by hash. Each candidate item is then verified by how much of its question and answer
appears in the document. The search never shuffles documents.

Words are case-insensitive runs of letters and digits. Null texts are treated as empty, and items
and documents without words match nothing. Items are deduplicated. Rows with the same id and text
count as one document, and null ids are preserved. Texts are never truncated, extra columns pass
through regardless of their names, and an empty table or benchmark produces no leaks.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    concat,
    count,
    explode,
    lit,
    pmod,
    size,
    xxhash64,
)

from leadmart.llm import batches, documents
from leadmart.llm.bm25 import Bm25Index, inverse_document_frequency
from leadmart.llm.documents import KEY
from leadmart.operators.lineage import scratch_table
from leadmart.operators.sizing import create_local_df

# Items are indexed in chunks of at most this many words, so that partial copies are retrieved too.
# Passages are twice as long and overlap by half, so a copied chunk always fits within one passage.
CHUNK_WORDS = 16

# N-gram size for overlap: an item's word is matched if it is in an n-gram found in the document.
OVERLAP_WORDS = 3

# Larger benchmarks are indexed and searched in shards of about this many words.
INDEX_WORDS = 2_000_000

_EVIDENCE_COLUMNS = ("score", "question_overlap", "answer_overlap", "quoted_words")
_MATCH_FIELDS = (
    "doc_id long, text_hash long, item_key long,"
    " score double, question_overlap double, answer_overlap double, quoted_words long"
)


class Thresholds(NamedTuple):
    """Thresholds for candidate retrieval and leak verification.

    An item is retrieved if a passage reaches the fraction `score` of the full BM25 score of one of
    its chunks. It has leaked if the fraction `overlap` of both its question and answer words is
    matched around those passages; an empty question or answer counts as fully matched. It has also
    leaked if `quotation` consecutive words match, for example when cleaning has removed the rest.
    Such quotations are always retrieved, regardless of score.
    """

    score: float = 0.6
    overlap: float = 0.5
    quotation: int = 13


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all input columns."""
    leaks_df = scratch_table(find_leaks(docs_df, benchmark_df, thresholds).select(*KEY))
    return documents.join_results(docs_df, leaks_df, how="left_anti").select("doc.*")


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: Thresholds = Thresholds(),
    index_words: int = INDEX_WORDS,
) -> DataFrame:
    """Return one row per document and leaked item, with `KEY`, `item_id` and evidence columns.

    `benchmark_df` has `item_id` and either `question` and `answer`, or only `text`, whose last
    quarter is then treated as the answer. The evidence columns are the best `score`,
    `question_overlap`, `answer_overlap`, and the number of `quoted_words`; see `Thresholds`.
    """
    spark = docs_df.sparkSession
    items_df = scratch_table(_tokenize_items(benchmark_df))
    texts_df = documents.select_keyed_texts(docs_df)
    match_dfs = [create_local_df(spark, [], _MATCH_FIELDS)]
    for shard in _build_index_shards(items_df, index_words, thresholds.quotation):
        shard_broadcast = spark.sparkContext.broadcast(shard)
        search = partial(_find_matches, shared=shard_broadcast, thresholds=thresholds)
        match_dfs.append(
            scratch_table(batches.map_partitions(texts_df, search, _MATCH_FIELDS))
        )
        shard_broadcast.unpersist()
    return (
        reduce(DataFrame.unionByName, match_dfs)
        .join(items_df.select("item_key", "item_id"), "item_key")
        .select(*KEY, "item_id", *_EVIDENCE_COLUMNS)
        .distinct()
    )


@dataclass(frozen=True)
class _IndexedItems:
    """A benchmark shard: its vocabulary, its items as term ids, and a BM25 index of their chunks.

    `runs` holds the sorted hashes of all quotation-length n-grams, deduplicated per item.
    """

    terms: pa.Array
    keys: list[int]
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    item_of_piece: np.ndarray
    index: Bm25Index
    runs: np.ndarray
    item_of_run: np.ndarray


def _tokenize_items(benchmark_df: DataFrame) -> DataFrame:
    tokenize_udf = documents.make_text_udf(_word_lists, "words array<string>")

    def tokenize(column_name: str) -> Column:
        return tokenize_udf(documents.text_or_empty(column_name))["words"]

    if {"question", "answer"} <= set(benchmark_df.columns):
        words = concat(tokenize("question"), tokenize("answer"))
        n_question = size(tokenize("question"))
    else:
        words = tokenize("text")
        n_question = ceil(size(words) * 0.75)
    items_df = benchmark_df.select(
        "item_id", words.alias("words"), n_question.alias("n_question")
    )
    items_df = items_df.where(size("words") > 0).distinct()
    return items_df.withColumn("item_key", xxhash64(*items_df.columns))


def _build_index_shards(
    items_df: DataFrame, index_words: int, ngram_size: int
) -> Iterator[_IndexedItems]:
    """Yield index shards that use global term statistics, so scores do not depend on sharding."""
    word_count = size("words")
    n_items, n_words, n_chunks = items_df.agg(
        count("*"), F.sum(word_count), F.sum(ceil(word_count / CHUNK_WORDS))
    ).first()
    term = explode(array_distinct("words")).alias("term")
    doc_freqs_df = items_df.select(term).groupBy("term").count()

    n_shards = math.ceil((n_words or 0) / index_words)
    for shard_id in range(n_shards):
        shard_df = items_df.where(pmod("item_key", lit(n_shards)) == shard_id)
        items = shard_df.select("item_key", "words", "n_question").toArrow()
        if items.num_rows:
            doc_freqs = doc_freqs_df.join(
                shard_df.select(term), "term", "left_semi"
            ).toArrow()
            yield _build_index(
                items,
                doc_freqs.sort_by("term"),
                n_items,
                n_words / n_chunks,
                ngram_size,
            )


def _build_index(
    items: pa.Table,
    doc_freqs: pa.Table,
    n_items: int,
    mean_length: float,
    ngram_size: int,
) -> _IndexedItems:
    words = items["words"].combine_chunks()
    vocabulary = doc_freqs["term"].combine_chunks()
    term_ids = pc.index_in(words.flatten(), vocabulary).to_numpy()
    n_words = batches.list_lengths(words)
    n_question = items["n_question"].to_numpy()
    qa_segments = np.split(
        term_ids, np.cumsum(np.column_stack([n_question, n_words - n_question]))[:-1]
    )

    n_chunks = -(-n_words // CHUNK_WORDS)
    chunk_items = batches.lengths_to_segment_ids(n_chunks)
    chunk_lengths = (
        n_words[chunk_items] + batches.concat_ranges(0, n_chunks)
    ) // n_chunks[chunk_items]
    idf = inverse_document_frequency(doc_freqs["count"].to_numpy(), n_items)
    index = Bm25Index(term_ids, chunk_lengths, idf, mean_length)

    ngram_items, _, hashes = _hash_ngrams(term_ids, n_words, ngram_size)
    order = np.lexsort((ngram_items, hashes))
    order = order[batches.is_run_start(hashes[order], ngram_items[order])]
    keys = items["item_key"].to_pylist()
    return _IndexedItems(
        vocabulary,
        keys,
        qa_segments[::2],
        qa_segments[1::2],
        chunk_items,
        index,
        hashes[order],
        ngram_items[order],
    )


def _hash_ngrams(
    term_ids: np.ndarray, n_words: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, offset within the text, and hash of each in-vocabulary n-gram."""
    text_ids = batches.lengths_to_segment_ids(n_words)
    n_unknown = batches.lengths_to_offsets(term_ids < 0)
    starts = np.flatnonzero(n_unknown[ngram_size:] == n_unknown[:-ngram_size])
    starts = starts[text_ids[starts] == text_ids[starts + ngram_size - 1]]
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(ngram_size):
        hashes = hashes * batches.GOLDEN_GAMMA + term_ids[starts + shift].astype(
            np.uint64
        )
    return (
        text_ids[starts],
        starts - batches.lengths_to_offsets(n_words)[text_ids[starts]],
        hashes,
    )


def _tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a lookup table of normalised words, each word's index in it, and per-text word counts.

    Each distinct whitespace-delimited token is lowercased and split only once.
    """
    tokens = batches.split_words(texts)
    token_ids, unique_tokens = batches.dictionary_encode(tokens.values)
    casefolded = pc.replace_substring(pc.utf8_lower(unique_tokens), "ß", "ss")
    subtokens = batches.split_words(
        pc.replace_substring_regex(casefolded, r"[^\pL\pM\pN]+", " ")
    )
    n_subtokens = batches.list_lengths(subtokens)[token_ids]
    word_indices = batches.concat_ranges(
        subtokens.offsets.to_numpy()[token_ids], n_subtokens
    )
    return (
        subtokens.values,
        word_indices,
        batches.sum_segments(n_subtokens, batches.list_lengths(tokens)),
    )


def _word_lists(texts: pa.Array) -> dict:
    word_table, word_indices, n_words = _tokenize_texts(texts)
    return {
        "words": pa.ListArray.from_arrays(
            batches.lengths_to_offsets(n_words), word_table.take(word_indices)
        )
    }


def _find_matches(
    rows: Iterable[pa.RecordBatch], shared: Broadcast, thresholds: Thresholds
) -> Iterator[dict]:
    shard: _IndexedItems = shared.value
    for batch in batches.split_by_text_bytes(rows, 2 * documents.SLICE_BYTES):
        word_table, word_indices, n_words = _tokenize_texts(batch["text"])
        term_ids = (
            pc.index_in(word_table, shard.terms).fill_null(-1).to_numpy()[word_indices]
        )
        n_passages = np.maximum(-(-n_words // CHUNK_WORDS) - 1, 1)
        passage_rows = batches.lengths_to_segment_ids(n_passages)
        passage_starts = batches.concat_ranges(0, n_passages) * CHUNK_WORDS

        candidates = defaultdict(list)
        queries = _passage_terms(term_ids, n_words, n_passages)
        for passage, chunk, score in shard.index.search(*queries, thresholds.score):
            candidates[passage_rows[passage], shard.item_of_piece[chunk]].append(
                (passage_starts[passage], score)
            )

        offsets = batches.lengths_to_offsets(n_words)
        for passage, item in _find_quote_candidates(
            shard, term_ids, n_words, n_passages, thresholds.quotation
        ):
            row = passage_rows[passage]
            start = passage_starts[passage]
            query = term_ids[offsets[row] : offsets[row + 1]][
                start : start + 2 * CHUNK_WORDS
            ]
            chunk_range = np.searchsorted(shard.item_of_piece, [item, item + 1])
            candidates[row, item].append(
                (start, shard.index.best_score(query, *chunk_range))
            )

        leaks = []
        for (row, item), hits in candidates.items():
            starts, scores = zip(*hits, strict=True)
            question = shard.questions[item].tolist()
            answer = shard.answers[item].tolist()
            doc_terms = term_ids[offsets[row] : offsets[row + 1]]
            context = _extract_context(
                doc_terms, starts, margin=len(question) + len(answer)
            )
            if evidence := _verify_leak(question, answer, context, thresholds):
                leaks.append((row, shard.keys[item], round(max(scores), 6), *evidence))
        for columns in batches.iter_column_batches(
            leaks, ("row", "item_key", *_EVIDENCE_COLUMNS)
        ):
            yield columns | batches.take(batch, KEY, np.array(columns["row"]))


def _find_quote_candidates(
    shard: _IndexedItems,
    term_ids: np.ndarray,
    n_words: np.ndarray,
    n_passages: np.ndarray,
    ngram_size: int,
) -> Iterator[tuple[int, int]]:
    """Return distinct (passage, item) pairs with a hash match on an n-gram starting in the passage."""
    rows, starts, hashes = _hash_ngrams(term_ids, n_words, ngram_size)
    found, first_indices = batches.search_sorted_keys(shard.runs, hashes)
    rows = rows[found]
    n_items = np.searchsorted(shard.runs, hashes[found], "right") - first_indices
    passage_idx = np.minimum(starts[found] // CHUNK_WORDS, n_passages[rows] - 1)
    passages = np.repeat(
        batches.lengths_to_offsets(n_passages)[rows] + passage_idx, n_items
    )
    pairs = np.unique(
        passages << 32
        | shard.item_of_run[batches.concat_ranges(first_indices, n_items)]
    )
    return zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist(), strict=True)


def _passage_terms(
    term_ids: np.ndarray, n_words: np.ndarray, n_passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's distinct in-vocabulary term ids, flattened, and the count per passage."""
    known_indices = np.flatnonzero(term_ids >= 0)
    rows = batches.lengths_to_segment_ids(n_words)[known_indices]
    half_idx = (
        known_indices - batches.lengths_to_offsets(n_words)[rows]
    ) // CHUNK_WORDS
    pairs = (batches.lengths_to_offsets(n_passages)[rows] + half_idx) << 32 | term_ids[
        known_indices
    ]
    first_half_pairs = pairs[half_idx < n_passages[rows]]
    second_half_pairs = pairs[half_idx > 0] - (1 << 32)
    pairs = np.sort(np.concatenate([first_half_pairs, second_half_pairs]))
    pairs = pairs[batches.is_run_start(pairs)]
    return pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=n_passages.sum())


def _extract_context(
    term_ids: np.ndarray, passage_starts: Iterable[int], margin: int
) -> list[int]:
    """Merge the passages with `margin` words on each side, marking gaps with an unknown term (-1)."""
    context, prev_end = [], 0
    for passage_start in sorted(passage_starts):
        start = max(passage_start - margin, prev_end)
        end = passage_start + 2 * CHUNK_WORDS + margin
        context += [-1] * int(start > prev_end) + term_ids[start:end].tolist()
        prev_end = end
    return context


def _verify_leak(
    question: list[int], answer: list[int], context: list[int], thresholds: Thresholds
) -> tuple[float, float, int] | None:
    """Return the question overlap, answer overlap and quoted word count, or None if not a leak."""
    overlaps = [
        (
            _count_matched_words(segment, context, min(OVERLAP_WORDS, len(segment)))
            / len(segment)
            if segment
            else 1.0
        )
        for segment in (question, answer)
    ]
    n_quoted = _count_matched_words(question + answer, context, thresholds.quotation)
    return (
        (*overlaps, n_quoted)
        if n_quoted or min(overlaps) >= thresholds.overlap
        else None
    )


def _count_matched_words(
    item_terms: list[int], context: list[int], ngram_size: int
) -> int:
    """Count the words in `item_terms` covered by an n-gram that also occurs in `context`."""

    def iter_ngrams(words: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(words[shift:] for shift in range(ngram_size)), strict=False)

    context_ngrams = set(iter_ngrams(context))
    matched_positions = set()
    for start, ngram in enumerate(iter_ngrams(item_terms)):
        if ngram in context_ngrams:
            matched_positions.update(range(start, start + ngram_size))
    return len(matched_positions)
