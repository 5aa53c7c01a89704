"""Test PII detection against reference regexes. All addresses, numbers and keys are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmart.llm.pii import find_spans, mask_pii, detect_pii
from tests.llm import corpora


def luhn_sum(digits):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return sum(
        doubled[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))
    )


def reference_pii_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 13 <= len(digits) <= 19
            and luhn_sum(digits) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


TEXT_FRAGMENTS = [
    *"a@.+- ()0é🙂\n",
    *"255 256 0001 x.org @b.c 1.2.3.4 4111111111111111 +49".split(),
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
@settings(deadline=None, database=None, max_examples=1000)
def test_base_pii_types_match_reference_regexes(text):
    kinds = ("email", "ip", "card", "phone")
    assert [
        span[:3] for span in find_spans(text) if span.kind in kinds
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 now",
            {"iban": "GB82 WEST 1234 5698 7654 32"},
        ),
        ("to BE68 5390 0754 7034 SOON", {"iban": "BE68 5390 0754 7034"}),
        ("pay GB83WEST12345698765432 now", {}),
        ("routing 123456780", {"routing_number": "123456780"}),
        ("routing 123456789", {}),
        ("about 123456780 stars", {}),
        ("they wrote 123-45-6789", {"ssn": "123-45-6789"}),
        ("order 123-45-6789", {}),
        ("SSN 666-45-6789", {}),
        ("Call (202) 555-0143.", {"national_phone": "(202) 555-0143"}),
        ("Call +1 (202) 555-0143.", {"phone": "+1 (202) 555-0143"}),
        ("rows 202 555 0143", {}),
        ("from 2001:db8::1 at 2030:45", {"ipv6": "2001:db8::1"}),
        ('api_key = "0a1b2c3d4e5f6g7h8i9j"', {"secret": "0a1b2c3d4e5f6g7h8i9j"}),
        ('colour = "0a1b2c3d4e5f6g7h8i9j"', {}),
        ('token = "aaaaaaaaaaaaaaaaaaa1"', {}),
    ],
)
def test_additional_pii_types_are_validated_by_checksum_and_context(text, expected):
    assert {
        span.kind: text[span.start : span.end] for span in find_spans(text)
    } == expected


def test_context_adjusts_score_without_suppressing_valid_card():
    texts = [f"{word} 4111 1111 1111 1111" for word in ("invoice", "see", "Visa")]
    assert [span.score for text in texts for span in find_spans(text)] == [
        0.35,
        0.65,
        1.0,
    ]


@pytest.mark.parametrize("unit", ["a", "7", "1.", "a@", "@a.b ", "+1 ", "=", "AB12"])
def test_detects_pii_at_end_of_long_text(unit):
    text = unit * 100_000 + " / jo@example.org"
    assert ("email", len(text) - 14, len(text)) in [
        span[:3] for span in find_spans(text)
    ]


def test_detects_and_masks_pii_per_row(spark):
    rows = [(1, "🙂 jo@example.org or +1 202 555 0143, 10.0.0.1@example.org")]
    rows += corpora.make_edge_case_rows()
    docs = corpora.with_conflicting_columns(corpora.make_corpus(spark, rows))
    spans = [list(map(tuple, row[0])) for row in docs.select(detect_pii()).collect()]
    assert spans == [find_spans(text or "") for _, text in rows]

    result = mask_pii(docs)
    actual = result.collect()
    unchanged_texts = [text for _, text in rows[1:]]
    assert [row.text for row in actual] == [
        "🙂 <EMAIL> or <PHONE>, <EMAIL>",
        *unchanged_texts,
    ]
    corpora.assert_columns_preserved(docs, result, actual)
