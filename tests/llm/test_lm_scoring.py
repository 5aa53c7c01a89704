"""Test the backoff automaton against a recursive reference implementation of the n-gram model."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from leadmart.llm.backoff_automaton import PRIOR_GROWTH, PRIOR_WEIGHT
from leadmart.llm.lm_scoring import score_documents
from leadmart.llm.sharded_counts import pack, unpack
from tests.llm import corpora
from tests.llm.corpora import make_corpus, generate_text

BOUNDARY = " "


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        self.vocabulary = [ngram for ngram in self.counts if len(ngram) == 1]
        self.size = sum(self.counts[ngram] for ngram in self.vocabulary)

    def grams(self, text):
        tokens = BOUNDARY, *corpora.split_words(corpora.lower_ascii(text)), BOUNDARY
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.size + 0.5 * (len(self.vocabulary) + 1)
            )
        context_count = self.counts[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        prior = PRIOR_WEIGHT * context_count**PRIOR_GROWTH
        return (
            (self.counts[ngram] + prior * backoff_prob) / (context_count + prior)
            if context_count
            else backoff_prob
        )

    def describe(self, text):
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.size,
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model_across_block_boundaries(spark, order):
    rows = [
        (n, generate_text(n % 40, n * 3 % 170)) for n in range(60)
    ] + corpora.make_edge_case_rows()

    def is_held_out(doc_id):
        return doc_id is not None and doc_id % 5 == 1

    model = ReferenceModel(
        [text for doc_id, text in rows if not is_held_out(doc_id)], order
    )
    expected = [
        (doc_id, is_held_out(doc_id), *model.describe(text)) for doc_id, text in rows
    ]
    scores = score_documents(
        make_corpus(spark, rows), col("doc_id") % 5 == 1, order, block_bytes=3000
    )

    def sort_rows(results):
        return sorted(
            map(tuple, results), key=lambda row: (str(row[0]), round(row[-2], 5))
        )

    pairs = zip(
        sort_rows(scores.drop("text_hash").collect()), sort_rows(expected), strict=True
    )
    for row, expected_row in pairs:
        assert row[:-2] == expected_row[:-2]
        assert row[-2:] == pytest.approx(expected_row[-2:], rel=1e-9)


def test_probabilities_sum_to_one_in_every_context():
    model = ReferenceModel(["a b a b c", "b a", ""], order=3)
    for context in [
        (),
        (BOUNDARY,),
        ("a",),
        ("a", "b"),
        (BOUNDARY, "b"),
        ("c", "a"),
        ("new",),
    ]:
        next_tokens = [*model.vocabulary, ("unknown",)]
        assert sum(
            model.probability(context + token) for token in next_tokens
        ) == pytest.approx(1)


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    scores = score_documents(
        make_corpus(spark, [(1, "a b"), (2, None)]), held_out=lit(True)
    )
    assert sorted(scores.drop("text_hash").collect()) == [
        (1, True, 3, 0, 0, 0.0, 0.0),
        (2, True, 1, 0, 0, 0.0, 0.0),
    ]


@pytest.mark.parametrize("numbers", [[], [0], [2**64 - 1, 1, 2**32]])
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers
