"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from leadmart.llm.hamming_trie import find_near_pairs
from leadmart.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    build_near_duplicate_edges,
)
from leadmart.operators.sizing import create_local_df
from tests.llm import corpora
from tests.llm.corpora import make_corpus, generate_text


def reference_fingerprint(text):
    words = corpora.split_words(corpora.lower_ascii(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def all_near_pairs(values, max_distance=3):
    return {
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if (a ^ b).bit_count() <= max_distance
    }


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def generate_clustered_values(seed, size):
    """Generate 64-bit values by flipping a few bits of earlier ones, with occasional random values."""
    rng, values = random.Random(seed), [0, 2**64 - 1]
    while len(values) < size:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(
            rng.choice(values) ^ flip_mask if len(values) % 20 else rng.getrandbits(64)
        )
    return sorted(set(values))


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_search_finds_each_near_pair_once_per_bucket(distance):
    buckets = [
        generate_clustered_values(1, 700),
        [5],
        generate_clustered_values(2, 300),
        list(range(1024)),
    ]
    values = np.array([value for bucket in buckets for value in bucket], np.uint64)
    actual = Counter()
    for a, b in find_near_pairs(values, np.array(list(map(len, buckets))), distance):
        actual.update(zip(values[a].tolist(), values[b].tolist(), strict=True))
    assert actual == Counter(
        pair for bucket in buckets for pair in all_near_pairs(bucket, distance)
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    values = generate_clustered_values(3, 400)
    signed_values = np.array(values, np.uint64).view(np.int64)
    fingerprints_df = create_local_df(
        spark, [(value,) for value in signed_values.tolist()], "fingerprint long"
    )
    with corpora.small_batches(spark, 100):
        edges = build_near_duplicate_edges(fingerprints_df, max_bucket=24).collect()
    pairs = {tuple(sorted(node % 2**64 for node in edge)) for edge in edges}
    assert find_connected_components(values, pairs) == find_connected_components(
        values, all_near_pairs(values)
    )


def test_groups_match_brute_force(spark):
    words, rng, rows = generate_text("drifting", 600).split(), random.Random(4), []
    for doc_id in rng.sample(range(100), 40):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    rows += [
        *corpora.make_edge_case_rows(),
        (200, "One  TWO"),
        (201, "one\ttwo"),
        (202, "a"),
        (203, "a b c"),
    ]
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, all_near_pairs(distinct_fingerprints)
    )
    assert max(map(len, components.values())) > 5

    def get_component_id(fingerprint):
        doc_ids = {
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[fingerprint]
        }
        return min(doc_ids - {None}, default=None)

    actual = near_duplicate_groups(make_corpus(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == (
        Counter(
            (doc_id, fingerprint, get_component_id(fingerprint))
            for doc_id, fingerprint in doc_fingerprints
        )
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    a, b, c = (generate_text(seed, 80) for seed in "abc")
    rows = [
        (5, a),
        (2, a.upper(), "fr"),
        (2, a.upper(), "de"),
        (None, a),
        (None, b),
        (None, b),
    ]
    docs = corpora.with_conflicting_columns(
        make_corpus(spark, [*rows, (7, c), (8, None), (9, "")])
    )
    result = drop_near_duplicates(docs)
    actual = result.collect()
    expected = [(2, "de"), (None, "en"), (7, "en"), (8, "en")]
    assert Counter((row.doc_id, row.lang) for row in actual) == Counter(expected)
    corpora.assert_columns_preserved(docs, result, actual)
