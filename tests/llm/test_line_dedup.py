"""Test line deduplication against an in-memory reference implementation."""

import random
from collections import Counter, defaultdict

import pytest

from leadmart.llm.line_dedup import (
    decode_bitmap,
    drop_repeated_lines,
    build_keep_bitmaps,
    line_report,
)
from tests.llm import corpora
from tests.llm.corpora import to_multiset, make_corpus


def reference_line_dedup(rows, min_documents, keep_first):
    def normalize(line):
        return corpora.lower_ascii(line).strip(" \t\n\x0b\x0c\r")

    line_locations = defaultdict(set)
    for doc_id, text in rows:
        for line_idx, line in enumerate((text or "").split("\n")):
            line_locations[normalize(line)].add(
                (doc_id is None, doc_id or 0, text or "", line_idx)
            )
    frequent_lines = {
        line: min(locations)
        for line, locations in line_locations.items()
        if line and len({location[:3] for location in locations}) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line_idx, line in enumerate(lines)
            if normalize(line) not in frequent_lines
            or (
                keep_first
                and frequent_lines[normalize(line)]
                == (doc_id is None, doc_id or 0, text, line_idx)
            )
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), corpora.sha256(
            "\n".join(kept_lines)
        )


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize(("min_documents", "batch_rows"), [(10, 7), (3, 50)])
def test_matches_brute_force_across_batch_boundaries(
    spark, min_documents, batch_rows, keep_first
):
    rng = random.Random(1)
    line_pool = [
        "Menu",
        " MENU\t",
        "menu\r",
        "É",
        "é",
        "",
        "  ",
        *(f"line {n}" for n in range(60)),
    ]
    weights = [40, 10, 10, 4, 4, 5, 5, *(3 / (1 + n / 10) for n in range(60))]
    texts = [
        "\n".join(rng.choices(line_pool, weights, k=rng.randrange(12)))
        for _ in range(120)
    ]
    rows = list(enumerate(texts))
    rows += [
        *corpora.make_edge_case_rows(),
        rows[0],
        rows[1],
        (None, "menu\nline 1"),
        (-5, "own\n" * 40),
    ]
    with corpora.small_batches(spark, batch_rows):
        actual = to_multiset(
            line_report(make_corpus(spark, rows), min_documents, keep_first)
        )
    assert actual == Counter(reference_line_dedup(rows, min_documents, keep_first))


def test_default_threshold_is_ten_distinct_documents(spark):
    rows = [(n, f"own {n}\nin ten" + "\nin nine\nin nine" * (n < 9)) for n in range(10)]
    bitmaps = build_keep_bitmaps(make_corpus(spark, [*rows, rows[0]])).collect()
    assert sorted(row.doc_id for row in bitmaps) == list(range(1, 10))
    assert {tuple(decode_bitmap(row.keep_bitmap, 4)) for row in bitmaps} == {
        (1, 0, 1, 1)
    }


@pytest.mark.parametrize("drop_blank", [False, True])
def test_rewrites_text_and_preserves_other_columns(spark, drop_blank):
    rows = [(1, "a\nfooter\n}"), (2, "FOOTER\nb\n}"), (3, "footer"), (4, None)]
    docs = corpora.with_conflicting_columns(make_corpus(spark, rows))
    result = drop_repeated_lines(
        docs, min_documents=2, min_chars=2, drop_blank=drop_blank
    )
    actual = sorted(result.collect())
    expected = [("a\nfooter\n}", 10), ("b\n}", 3), ("", 0), (None, None)]
    assert [(row.text, row.n_chars) for row in actual] == expected[
        : 2 if drop_blank else 4
    ]
    corpora.assert_columns_preserved(docs, result, actual)
