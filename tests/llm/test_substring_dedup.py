"""Test substring deduplication against a brute-force, in-memory reference implementation."""

import random
from collections import Counter, defaultdict
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmart.llm.anchors import find_anchor_runs
from leadmart.llm.substring_dedup import (
    remove_repeats,
    repeat_report,
    find_repeated_spans,
)
from leadmart.llm.suffixes import longest_previous_factors, sort_suffixes
from tests.llm import corpora
from tests.llm.corpora import to_multiset, make_corpus, generate_text


def reference_substring_dedup(rows, size, keep_first):
    """Yield each document's ID, byte length, retained bytes and maximal removed spans."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    occurrences = defaultdict(list)
    for doc_id, data in texts:
        for start in range(len(data) - size + 1):
            occurrences[data[start : start + size]].append(
                (doc_id is None, doc_id or 0, start)
            )
    first_occurrences = {
        window: min(positions)
        for window, positions in occurrences.items()
        if len(positions) > 1
    }
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            first = first_occurrences.get(data[start : start + size])
            if first and not (
                keep_first and first == (doc_id is None, doc_id or 0, start)
            ):
                removal_mask[start : start + size] = b"\1" * size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), retained, tuple((run[0], run[-1] + 1) for run in runs)


@given(st.text("ab\0", min_size=1, max_size=60), st.integers(1, 4))
@settings(deadline=None, database=None)
def test_longest_previous_factors_match_brute_force(text, min_length):
    data, n = text.encode(), len(text)
    padded = np.frombuffer(data + bytes(range(128, 128 + n)), np.uint8)
    suffix_array, lcp = sort_suffixes(padded, np.arange(n), n)
    lengths = longest_previous_factors(suffix_array, lcp, min_length)
    for start, length in zip(suffix_array, lengths, strict=True):
        longest = max(
            [0, *(len(commonprefix([data[start:], data[i:]])) for i in range(start))]
        )
        assert length == (longest if longest >= min_length else 0)


@given(st.lists(st.text("abé", max_size=80)), st.integers(1, 24), st.integers(1, 24))
@settings(deadline=None, database=None)
def test_each_window_has_one_content_defined_anchor(texts, window, anchor_bytes):
    runs = find_anchor_runs(
        pa.array(texts, pa.string()), window, min(anchor_bytes, window)
    )
    anchors, positions = defaultdict(set), []
    for row, start, n_windows, anchor, _ in zip(*runs, strict=True):
        for offset in range(start, start + n_windows):
            anchors[texts[row].encode()[offset : offset + window]].add(anchor)
            positions.append((row, offset))
    window_counts = [len(text.encode()) - window + 1 for text in texts]
    assert positions == [
        (row, offset)
        for row, count in enumerate(window_counts)
        for offset in range(count)
    ]
    assert all(len(window_anchors) == 1 for window_anchors in anchors.values())


@pytest.mark.parametrize("keep_first", [False, True])
def test_matches_brute_force(spark, keep_first):
    shared = generate_text("shared", 90)
    boundary = generate_text("border", 90)
    rows = [
        (n, f"{generate_text(n, 30)} {shared[n:]} {generate_text(-n, 30)}")
        for n in range(1, 20)
    ]
    rows += [
        *corpora.make_edge_case_rows(),
        (100, f"<{boundary[:200]}>"),
        (101, f"[{boundary[:200]}]"),
        (102, f"<{boundary[250:449]}>"),
        (103, f"[{boundary[250:449]}]"),
        (104, "x" * 200),
        (105, "y" * 201),
        (106, "äb" * 4000),
        (107, shared[:150]),
        (108, shared[150:300]),
        (109, generate_text("echo", 60) * 2),
        (None, shared),
    ]
    expected = Counter(
        (doc_id, size, size - len(retained), len(spans), corpora.sha256(retained))
        for doc_id, size, retained, spans in reference_substring_dedup(
            rows, 200, keep_first
        )
    )
    assert (
        to_multiset(repeat_report(make_corpus(spark, rows), keep_first=keep_first))
        == expected
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_splitting_skewed_anchors_preserves_all_matches(spark, keep_first):
    rng = random.Random(2)
    base = generate_text("base", 25)
    edits = [(rng.randrange(len(base)), rng.choice("#+")) for _ in range(150)]
    rows = [
        (n, base[:offset] + char + base[offset + 1 :])
        for n, (offset, char) in enumerate(edits)
    ]
    rows += [*((n, base) for n in range(150, 200)), rows[0], (200, "z" * 9000)]
    actual = find_repeated_spans(
        make_corpus(spark, rows), 20, keep_first, bucket_suffixes=60
    ).collect()
    expected = {
        doc_id: spans
        for doc_id, _, _, spans in reference_substring_dedup(rows, 20, keep_first)
        if spans
    }
    assert {row.doc_id: tuple(map(tuple, row.spans)) for row in actual} == expected


def test_keeps_first_occurrence_and_respects_utf8_boundaries(spark):
    rows = [(2, "B: 0123456789ö!"), (1, "A= 0123456789ä?"), (3, None)]
    docs = corpora.with_conflicting_columns(make_corpus(spark, rows))
    result = remove_repeats(docs, min_bytes=10)
    actual = sorted(result.collect())
    assert [row.text for row in actual] == [rows[1][1], "B:!", None]
    assert [row.n_chars for row in actual] == [15, 3, None]
    corpora.assert_columns_preserved(docs, result, actual)
