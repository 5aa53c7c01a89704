"""Filter out documents that are too short, too repetitive, or perplexity outliers in their language.

Unusually high perplexity indicates gibberish or a wrong language label; unusually low perplexity
indicates keyword lists and other templated text. The language models are trained on all documents
that pass the prose heuristics, since a model trained on spam would score it as normal. For the same
reason, each language is split into two folds by text hash, and each fold is scored by a model
trained on the other, which has seen neither the document nor its duplicates. A model's perplexity
band is computed from the distinct texts it scores that pass the base checks, so duplicates count
once. If there are no such texts, there is no band and none of its documents are kept.

A null text has no words and is rejected as too short. A null `lang` is treated as its own language.
Every row is counted and evaluated, including null ids and duplicates. Texts are never truncated,
extra columns pass through regardless of their names, and empty input returns no rows. Band bounds
are inclusive.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, first, greatest, lit, log, when, xxhash64

from leadmart.llm import batches, documents
from leadmart.llm.documents import KEY
from leadmart.llm.kneser_ney import BROADCAST_NGRAMS, ORDER, KneserNeyModel, train_model
from leadmart.operators.joins import join_dimension
from leadmart.operators.lineage import scratch_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Characters typical of markup and spam, and the maximum symbol-to-word ratio for training texts.
SYMBOLS = b"#*$%&|<>"
MAX_SYMBOLS_PER_WORD = 0.1

# Minimum extent of a band below and above the median, as perplexity factors. The upper factor is
# larger because a single foreign-language quotation can double a good text's perplexity.
MIN_FACTOR_BELOW, MIN_FACTOR_ABOVE = 1.5, 2.5

# Histogram bin width for log-perplexities, giving at most a few thousand bins per language.
_BIN_WIDTH = 0.002

_METRIC_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, perplexity double"
)


def drop_low_quality(
    docs: DataFrame, order: int = ORDER, deviations: float = 8.0
) -> DataFrame:
    """Return the documents that `quality_report` marks as `kept`, preserving all columns."""
    passing_keys = (
        quality_report(docs, order, deviations).where("kept").select(*KEY, "lang")
    )
    return documents.join_results(docs, passing_keys, "lang", how="left_semi").select(
        "doc.*"
    )


def quality_report(
    docs: DataFrame,
    order: int = ORDER,
    deviations: float = 8.0,
    broadcast_ngrams: int = BROADCAST_NGRAMS,
) -> DataFrame:
    """Return each row's `KEY`, `lang`, quality metrics, perplexity band and filter result.

    - `n_words` and `word_chars`: words split on ASCII whitespace, and their total length;
    - `n_symbols`: occurrences of `SYMBOLS`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in a trigram that occurs more than once in the text;
    - `base_failed`: whether the text has too few words or too many repeated words;
    - `perplexity`: per-byte perplexity, with band bounds `min_perplexity` and `max_perplexity`;
    - `kept`: not `base_failed`, and within the band.

    Models with more than `broadcast_ngrams` n-grams use sharded lookups, with identical results.
    """
    texts = documents.select_keyed_texts(docs, "lang")
    fold = col("text_hash") < 0
    training_texts = texts.withColumn("language", xxhash64("lang", fold))
    model = train_model(training_texts, order, learn_from=_is_prose)
    scoring_texts = texts.withColumn("language", xxhash64("lang", ~fold))
    scored = model.apply(
        scoring_texts, _compute_all_metrics, _METRIC_FIELDS, broadcast_ngrams
    )
    deduped_scores = (
        scored.where(~col("base_failed"))
        .groupBy("language", "text_hash")
        .agg(F.min("perplexity").alias("perplexity"))
    )
    in_band = col("perplexity").between(col("min_perplexity"), col("max_perplexity"))
    return (
        join_dimension(
            scored,
            scratch_table(perplexity_bands(deduped_scores, deviations)),
            ["language"],
        )
        .withColumn("kept", ~col("base_failed") & in_band)
        .drop("language")
    )


def perplexity_bands(scored: DataFrame, deviations: float) -> DataFrame:
    """Compute the accepted perplexity range for each `language`.

    The band is the median log-perplexity plus or minus `deviations` median absolute deviations.
    Unlike fixed percentiles, it rejects almost nothing in a clean corpus and stays stable until
    half of the documents are low quality.
    """
    binned = F.round(log("perplexity") / _BIN_WIDTH) * _BIN_WIDTH
    histogram = scored.groupBy("language", binned.alias("value")).count()
    histogram = _with_median(histogram, "value", "centre")
    histogram = histogram.withColumn("distance", F.abs(col("value") - col("centre")))
    median = exp(first("centre"))
    factor = exp(deviations * first("spread"))
    return (
        _with_median(histogram, "distance", "spread")
        .groupBy("language")
        .agg(
            (median / greatest(factor, lit(MIN_FACTOR_BELOW))).alias("min_perplexity"),
            (median * greatest(factor, lit(MIN_FACTOR_ABOVE))).alias("max_perplexity"),
        )
    )


def _with_median(histogram: DataFrame, value_col: str, output_col: str) -> DataFrame:
    window = Window.partitionBy("language")
    in_upper_half = 2 * F.sum("count").over(window.orderBy(value_col)) >= F.sum(
        "count"
    ).over(window)
    candidates = histogram.withColumn(output_col, when(in_upper_half, col(value_col)))
    return candidates.withColumn(output_col, F.min(output_col).over(window))


def _is_prose(texts: pa.Array) -> np.ndarray:
    metrics = _compute_text_metrics(texts)
    has_few_symbols = MAX_SYMBOLS_PER_WORD * metrics["n_words"] >= metrics["n_symbols"]
    return has_few_symbols & ~metrics["base_failed"]


def _compute_all_metrics(
    model: KneserNeyModel, texts: pa.Array, languages: pa.Array
) -> dict:
    return _compute_text_metrics(texts) | {
        "perplexity": model.perplexities(texts, languages)
    }


def _compute_text_metrics(texts: pa.Array) -> dict:
    words = batches.split_words(texts)
    text_bytes = batches.as_bytes(texts)
    n_words = batches.list_lengths(words)
    n_repeats = batches.sum_segments(_in_repeated_window(words), n_words)
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in text_bytes
    )
    return {
        "n_words": n_words,
        "word_chars": batches.sum_segments(
            pc.utf8_length(words.values).to_numpy(), n_words
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in text_bytes
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in non_blank_lines],
        "n_repeat_words": n_repeats,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeats > MAX_REPEAT_PERCENT * n_words),
    }


def _in_repeated_window(words: pa.ListArray) -> np.ndarray:
    word_ids = batches.dictionary_encode(words.values)[0].astype(np.uint64)
    text_ids = batches.lengths_to_segment_ids(batches.list_lengths(words)).astype(
        np.uint64
    )
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    shift = np.uint64(32)
    prefixes = text_ids[:-2] << shift | word_ids[:-2]
    suffixes = word_ids[1:-1] << shift | word_ids[2:]
    trigram_hashes = batches.hash_pairs(prefixes, suffixes)[starts]
    sort_idx = np.argsort(trigram_hashes)
    _, counts = batches.get_run_bounds(batches.is_run_start(trigram_hashes[sort_idx]))
    repeat_starts = starts[sort_idx[np.repeat(counts > 1, counts)]]
    covered = np.zeros(len(word_ids), bool)
    covered[repeat_starts] = covered[repeat_starts + 1] = covered[repeat_starts + 2] = (
        True
    )
    return covered
