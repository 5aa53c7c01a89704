"""Test token budget allocation against hand-computed values, and per-leaf prefix sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from leadmart.llm.mixing import ANY, Recipe, allocate_leaf_budgets, mix_sources
from leadmart.operators.sizing import create_local_df
from tests.llm import corpora

LEAVES_SCHEMA = "domain string, lang string, source string, supply long"

TREE = [
    ("web", "en", "a", 1000),
    ("web", "en", "b", 10),
    ("web", "de", "c", 1000),
    ("books", "en", "d", 100),
    ("books", "de", "e", 50),
]


@pytest.mark.parametrize(
    ("recipe", "expected"),
    [
        pytest.param(
            Recipe({}, 200, 1), [40, 10, 50, 50, 50], id="a sibling covers a shortage"
        ),
        pytest.param(
            Recipe({}, 280, 1), [60, 10, 70, 90, 50], id="then the parent's sibling"
        ),
        pytest.param(
            Recipe({}, 1000, 1), [415, 10, 425, 100, 50], id="then another domain"
        ),
        pytest.param(
            Recipe({}, 1000, 3), [245, 30, 275, 300, 150], id="epochs raise the supply"
        ),
        pytest.param(
            Recipe({}, 10**15, 2), [2000, 20, 2000, 200, 100], id="all run dry"
        ),
        pytest.param(
            Recipe(
                {("web",): 3, (ANY, "en"): 4, ("web", "en"): 0.5, (ANY, ANY, "b"): 0},
                200,
            ),
            [50, None, 100, 40, 10],
            id="the most specific weight wins",
        ),
    ],
)
def test_reallocates_budget_shortfall_to_nearest_leaves(spark, recipe, expected):
    rows = allocate_leaf_budgets(
        create_local_df(spark, TREE, LEAVES_SCHEMA), recipe
    ).collect()
    budgets = {row.source: row.budget for row in rows}
    assert [budgets.get(source) for source in "abcde"] == expected


def test_each_leaf_samples_prefix_of_seeded_shuffle_order(spark):
    rng = random.Random(8)
    sources = rng.choices(["hot", "small", "rare", None], [70, 20, 3, 7], k=600)
    rows = [
        (n, "w " * rng.randrange(40), rng.choice(["en", "en", "de", None]), source)
        for n, source in enumerate(sources)
    ]
    rows += [(None, None), (None, "a b")]
    docs = corpora.with_conflicting_columns(corpora.make_corpus(spark, rows))
    domain = when(col("source") == "hot", "web")
    recipe = Recipe({}, 10_001, 3, seed=1)
    result = mix_sources(docs.withColumn("epoch", lit("mine")), recipe, domain)
    sampled_rows = result.collect()
    assert sum(row.tokens_taken for row in sampled_rows) == 10_001
    corpora.assert_columns_preserved(
        docs, result.drop(*result.columns[-5:]), sampled_rows
    )

    def group_by_leaf(samples):
        rows_by_leaf = defaultdict(list)
        for row in sorted(samples, key=lambda row: (row.epoch, row.shuffle_key)):
            rows_by_leaf[row.domain, row.lang, row.source].append(row)
        return rows_by_leaf

    all_rows = mix_sources(
        docs.repartition(5), Recipe({}, 10**9, 3, seed=1), domain
    ).collect()
    assert Counter(row.doc_id for row in all_rows) == {
        doc_id: 3 for doc_id, text, *_ in rows if text
    }
    shuffle_orders = group_by_leaf(all_rows)
    for leaf, samples in group_by_leaf(sampled_rows).items():
        assert samples[:-1] == shuffle_orders[leaf][: len(samples) - 1]
        assert samples[-1].doc_id == shuffle_orders[leaf][len(samples) - 1].doc_id
    ids_by_epoch = [
        [row.doc_id for row in shuffle_orders["web", "en", "hot"] if row.epoch == e]
        for e in (0, 1)
    ]
    assert ids_by_epoch[0] != ids_by_epoch[1]


def test_duplicate_rows_are_sampled_together_and_split_remaining_budget(spark):
    docs = corpora.make_corpus(spark, [(1, "x" * 10)] * 2)
    result = mix_sources(docs, Recipe(total_tokens=27), lit("web"), tokens="n_chars")
    assert corpora.to_multiset(result, "epoch", "tokens_taken") == {
        (0, 10): 2,
        (1, 3): 2,
    }


@pytest.mark.parametrize(
    "wrong", [{"weights": {("a",): -1}}, {"weights": {(): 1}}, {"max_epochs": 0}]
)
def test_rejects_invalid_recipe(wrong):
    with pytest.raises(ValueError):
        Recipe(**wrong)
