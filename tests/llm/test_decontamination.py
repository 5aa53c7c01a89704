"""Test BM25 retrieval against brute-force scoring, and leak detection on synthetic documents."""

from collections import Counter

import numpy as np
import pytest

from leadmart.llm.bm25 import K1, B, Bm25Index, inverse_document_frequency
from leadmart.llm.decontamination import Thresholds, drop_contaminated, find_leaks
from leadmart.operators.sizing import create_local_df
from tests.llm import corpora
from tests.llm.corpora import to_multiset, make_corpus, generate_text

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("min_score", [0.15, 0.4, 0.7, 1.0])
def test_block_max_wand_matches_brute_force(min_score):
    rng, n_terms = np.random.default_rng(6), 400

    def sample_terms(max_length):
        return (rng.zipf(1.2, rng.integers(1, max_length)) % n_terms).tolist()

    entries = [sample_terms(30) for _ in range(300)]
    queries = [set(sample_terms(90)) for _ in range(150)] + [
        set(),
        set(entries[7]),
        set(range(n_terms)),
    ]
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    idf = inverse_document_frequency(
        np.array([doc_freqs[term] for term in range(n_terms)]), len(entries)
    )
    mean_length = np.mean([len(entry) for entry in entries])

    expected = {}
    for entry_idx, entry in enumerate(entries):
        length_norm = K1 * (1 - B + B * len(entry) / mean_length)
        weights = {
            t: idf[t] * n * (K1 + 1) / (n + length_norm)
            for t, n in Counter(entry).items()
        }
        for query_idx, query in enumerate(queries):
            score = sum(weights[t] for t in weights if t in query) / sum(
                weights.values()
            )
            if score >= min_score:
                expected[query_idx, entry_idx] = score

    def flatten_with_lengths(term_lists):
        return np.array([t for term_ids in term_lists for t in term_ids]), np.array(
            list(map(len, term_lists))
        )

    index = Bm25Index(*flatten_with_lengths(entries), idf, mean_length)
    hits = list(index.search(*flatten_with_lengths(queries), min_score))
    assert len(hits) == len(expected)
    assert {(query, entry): score for query, entry, score in hits} == pytest.approx(
        expected
    )
    for query, entry, score in hits[::50]:
        terms = np.array(list(queries[query]))
        assert index.best_score(terms, entry, entry + 1) == pytest.approx(score)


def test_finds_leaks_regardless_of_position_and_index_sharding(spark):
    texts = [generate_text(f"item {n}", 14 + 2 * n) for n in range(25)] + [
        generate_text("long item", 300)
    ]
    texts.append(generate_text("sharp s", 20, "de") + " straße")
    items = [*enumerate(texts), (0, texts[0]), (90, None), (91, " ?! ")]
    items.append((None, generate_text("nameless", 20)))
    edited_text = " ".join(
        "xyz" if i % 12 == 5 else w for i, w in enumerate(texts[20].split())
    )
    contaminated_rows = [
        *(
            (
                n,
                f"{generate_text(n, n)} {texts[n % 27]} {generate_text(-n, n % 70)}",
                n % 27,
            )
            for n in range(150)
        ),
        (200, texts[26].upper().replace(" ", " — "), 26),
        (201, edited_text, 20),
        (202, f"{generate_text('very long', 30_000)} {texts[3]}", 3),
        (None, texts[4], 4),
        (204, " ".join(texts[24].split()[:13]), 24),
        (205, " ".join(texts[25].split()[140:165]), 25),
        (203, generate_text("nameless", 20), None),
    ]
    clean_rows = [
        *corpora.make_edge_case_rows(),
        (300, " ".join(sorted(texts[10].split()))),
        (301, " ".join(texts[24].split()[:12])),
    ]
    docs = make_corpus(
        spark,
        [row[:2] for row in [*contaminated_rows, contaminated_rows[0], *clean_rows]],
    )
    benchmark = create_local_df(spark, items, ITEMS_SCHEMA)
    leaks = find_leaks(docs, benchmark)
    assert to_multiset(leaks, "doc_id", "item_id") == Counter(
        (doc_id, item_id) for doc_id, _, item_id in contaminated_rows
    )
    assert to_multiset(find_leaks(docs, benchmark, index_words=500)) == to_multiset(
        leaks
    )


@pytest.mark.parametrize("length", [13, 7])
def test_finds_quotations_at_every_offset(spark, length):
    words = [f"word{n}" for n in range(64)]
    benchmark = create_local_df(
        spark, [(1, " ".join(words)), (2, " ".join(["too", *words]))], ITEMS_SCHEMA
    )
    ngrams = [words[start : start + length] for start in range(len(words) - length + 1)]
    contaminated_texts = [
        f"{generate_text(n, offset)} {' '.join(ngram)} {generate_text(-n, n % 3 * 20)}"
        for n, ngram in enumerate(ngrams)
        for offset in range(18)
    ]
    # The last word of each n-gram is in the next document; matches must not span documents.
    clean_texts = [
        text for ngram in ngrams for text in (" ".join(ngram[:-1]), ngram[-1])
    ]
    docs = make_corpus(spark, list(enumerate(contaminated_texts + clean_texts)))
    leaks = find_leaks(docs, benchmark, Thresholds(quotation=length))
    assert to_multiset(leaks, "doc_id", "item_id", "quoted_words") == Counter(
        (doc_id, item_id, length)
        for doc_id in range(len(contaminated_texts))
        for item_id in (1, 2)
    )


def test_question_match_requires_answer_when_item_has_one(spark):
    question = "Which river runs through the made-up town of Quillby on its way north?"
    items = [
        ("q1", question, "The Ombre"),
        ("q2", "Name the seven moons of Tarsk.", None),
    ]
    benchmark = create_local_df(
        spark, items, "item_id string, question string, answer string"
    )
    rows = [
        (1, f"Quiz. {question} Answer: the Ombre."),
        (2, f"Quiz. {question} Nobody knows."),
        (3, "name the seven moons of tarsk"),
        (4, None),
        (4, None),
    ]
    docs = corpora.with_conflicting_columns(make_corpus(spark, rows))
    result = drop_contaminated(docs, benchmark, Thresholds(quotation=20))
    actual = result.collect()
    assert sorted(row.doc_id for row in actual) == [2, 4, 4]
    corpora.assert_columns_preserved(docs, result, actual)


def test_empty_benchmark_returns_no_leaks(spark):
    assert find_leaks(
        make_corpus(spark, [(1, "text")]), create_local_df(spark, [], ITEMS_SCHEMA)
    ).isEmpty()
