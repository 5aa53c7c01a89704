"""Test quality heuristics and the Kneser-Ney model against pure-Python reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leadmart.llm.kneser_ney import END, FALLBACK_DISCOUNTS, START, train_model
from leadmart.llm.quality import drop_low_quality, perplexity_bands, quality_report
from leadmart.operators.sizing import create_local_df
from tests.llm import corpora
from tests.llm.corpora import to_multiset, make_corpus, generate_text

METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_metrics(text):
    words = corpora.split_words(text)
    lines = (text or "").split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(corpora.split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def byte_ngrams(text, order):
    data = START * (order - 1) + text.encode() + END
    return [data[i : i + order] for i in range(len(data) - order + 1)]


def reference_kneser_ney(texts, order):
    counts = {
        order: Counter(ngram for text in texts for ngram in byte_ngrams(text, order))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def estimate_discounts(length):
        n = Counter(counts[length].values())
        if not all(n[k] for k in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        discounts = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def probability(ngram):
        if not ngram:
            return 1 / 256
        ngram_counts = counts[len(ngram)]
        discounts = [0, *estimate_discounts(len(ngram))]
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        backoff_mass = sum(discounts[min(count, 3)] for count in successor_counts)
        discounted_count = ngram_counts[ngram] - discounts[min(ngram_counts[ngram], 3)]
        return (discounted_count + backoff_mass * probability(ngram[1:])) / sum(
            successor_counts
        )

    assert estimate_discounts(order) != FALLBACK_DISCOUNTS
    return probability


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_text(n, 20, lang), lang_id)
        for lang_id, lang in enumerate(["en", "de"])
        for n in range(5)
    ]
    return rows, create_local_df(spark, [*rows, ("", 7)], "text string, language long")


def test_perplexities_match_reference_kneser_ney(training):
    rows, train_df = training
    model = train_model(train_df, order=3).collect()
    texts = [generate_text("new", 15), generate_text("new", 15, "de"), "", "🙂\0"]
    for language in (0, 1):
        probability = reference_kneser_ney(
            [text for text, lang_id in rows if lang_id == language], 3
        )
        losses = [
            [-math.log(probability(ngram)) for ngram in byte_ngrams(text, 3)]
            for text in texts
        ]
        actual = model.perplexities(pa.array(texts), pa.array([language] * len(texts)))
        assert actual == pytest.approx(
            [math.exp(np.mean(text_losses)) for text_losses in losses], rel=1e-5
        )
    assert model.perplexities(pa.array(["abc"]), pa.array([99])) == pytest.approx([256])


def test_model_stores_all_ngrams_and_probabilities_sum_to_one(training):
    rows, train_df = training
    trigrams = {
        (lang_id, ngram)
        for text, lang_id in [*rows, ("", 7)]
        for ngram in byte_ngrams(text, 3)
    }
    ngrams = {
        (lang_id, ngram[start:]) for lang_id, ngram in trigrams for start in range(3)
    }
    distributed_model = train_model(train_df, order=3)
    model = distributed_model.collect()
    assert distributed_model.n_ngrams == len(ngrams)
    assert len(model.entries.hashes) == len(ngrams) + len(
        {(lang_id, ngram[:-1]) for lang_id, ngram in ngrams}
    )
    for context in (b"th", b"n ", b"??", START * 2):
        ngrams = np.array(
            [
                int.from_bytes(context + bytes([next_byte]), "little")
                for next_byte in range(256)
            ]
        )
        assert model.probabilities(0, ngrams).sum() == pytest.approx(1, abs=1e-5)


def test_perplexity_bands_use_per_language_median(spark):
    log_perplexities = {1: [1.0, 1.1, 1.2, 1.3, 5.0], 2: [2.0] * 3}
    rows = [
        (language, math.exp(value))
        for language, values in log_perplexities.items()
        for value in values
    ]
    scored_df = create_local_df(spark, rows, "language long, perplexity double")
    wide_band, narrow_band = sorted(
        map(tuple, perplexity_bands(scored_df, deviations=10).collect())
    )
    assert wide_band == pytest.approx((1, math.exp(0.2), math.exp(2.2)))
    assert narrow_band == pytest.approx((2, math.exp(2) / 1.5, math.exp(2) * 2.5))


@pytest.fixture(scope="module")
def mixed_rows():
    """Return clean documents (IDs below 1000) and synthetic low-quality documents."""
    rng = random.Random(5)
    clean_rows = [
        (n, generate_text(n, 50 + n, lang), lang)
        for n, lang in enumerate(["en", "de"] * 40)
    ]
    low_quality_texts = [
        " ".join(f"{word}$$$" for word in generate_text("spam", 80).split()),
        " | ".join(generate_text("menu", 80).split()),
        " ".join("".join(rng.choices("bcfjkmpqvwxyz", k=6)) for _ in range(80)),
        generate_text("short", 49),
        f"{generate_text('line', 30)}\n \n" * 3,
    ]
    return [
        *clean_rows,
        (999, generate_text(999, 90), None),
        *enumerate(low_quality_texts, 1000),
    ]


def test_metrics_match_reference_and_only_low_quality_rows_are_rejected(
    spark, mixed_rows
):
    rows = mixed_rows + corpora.make_edge_case_rows()
    report = quality_report(make_corpus(spark, rows)).collect()
    assert Counter(
        (row.doc_id, *(row[name] for name in METRIC_COLUMNS)) for row in report
    ) == Counter((doc_id, *reference_metrics(text)) for doc_id, text, *_ in rows)
    flags_by_id = {row.doc_id: (row.base_failed, row.kept) for row in report}
    assert {flags_by_id[doc_id] for doc_id, *_ in mixed_rows if doc_id < 1000} == {
        (False, True)
    }
    assert [flags_by_id[n] for n in range(1000, 1005)] == [(False, False)] * 3 + [
        (True, False)
    ] * 2


def test_sharded_model_matches_broadcast_model(spark, mixed_rows):
    docs = make_corpus(spark, mixed_rows + corpora.make_edge_case_rows())
    with corpora.small_batches(spark, 40):
        sharded_report = to_multiset(quality_report(docs, 4, 8.0, 150))
    assert sharded_report == to_multiset(quality_report(docs))


def test_rejects_templated_text_below_min_perplexity(spark, mixed_rows):
    # These pages share a template, so each fold's model learns it from the other fold.
    boilerplate = " ".join("a" * length for length in range(1, 61))
    templated_rows = [(-n, f"{boilerplate} {n}") for n in range(1, 9)]
    report = (
        quality_report(make_corpus(spark, mixed_rows + templated_rows))
        .where("doc_id = -1")
        .first()
    )
    assert report.perplexity < report.min_perplexity
    assert not report.base_failed and not report.kept


def test_duplicates_and_failed_rows_do_not_skew_perplexity_bands(spark, mixed_rows):
    # Each type of synthetic low-quality text has its own language and is at least a third of its rows.
    texts_by_id = dict(row[:2] for row in mixed_rows)
    noise_by_lang = {
        "empty": ["", None] * 25,
        "spam": [texts_by_id[1000]] * 50,
        "gibberish": [texts_by_id[1002]] * 50,
        "short": [f"#{n}" for n in range(1000, 1200)],
    }
    clean_rows = [
        (n, generate_text(n, 80 + n), lang) for lang in noise_by_lang for n in range(60)
    ]
    noise_rows = [
        (-n, text, lang)
        for lang in noise_by_lang
        for n, text in enumerate(noise_by_lang[lang], 1)
    ]
    rows = [*clean_rows, *noise_rows, (-1, "", "nothing but junk")]
    assert to_multiset(
        quality_report(make_corpus(spark, rows)), "doc_id", "lang", "kept"
    ) == Counter((doc_id, lang, doc_id >= 0) for doc_id, _, lang in rows)


def test_drops_low_quality_documents(spark, mixed_rows):
    extra_rows = [mixed_rows[0], (None, "short", None), (None, None)]
    docs = corpora.with_conflicting_columns(make_corpus(spark, mixed_rows + extra_rows))
    result = drop_low_quality(docs)
    actual = result.collect()
    assert sorted(row.doc_id for row in actual) == [0, *range(80), 999]
    corpora.assert_columns_preserved(docs, result, actual)
