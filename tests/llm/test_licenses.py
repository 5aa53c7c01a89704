"""Test license detection against a brute-force comparison of all passages and templates."""

import random
import re
from itertools import accumulate, chain, combinations
from textwrap import fill

import pytest

from leadmart.llm.license_templates import TEMPLATES, Template
from leadmart.llm.licenses import scan_licenses
from tests.llm import corpora
from tests.llm.corpora import make_corpus, generate_text


def get_license_text(spdx):
    return max(
        (template.text for template in TEMPLATES if template.license == spdx), key=len
    )


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], strict=False))


def reference_license_match(text, min_similarity):
    lines = text.split("\n")
    sentences = [sentence for line in lines for sentence in re.split("[.!?] ", line)]
    template_bigrams = [
        (bigrams(template.text), template.license) for template in TEMPLATES
    ]

    def find_best_match(passage):
        return max(
            (2 * len(passage & pairs) / (len(passage) + len(pairs)), len(pairs), spdx)
            for pairs, spdx in template_bigrams
        )

    sentence_words = [re.findall(r"[^\W_]+", sentence) for sentence in sentences]
    offsets = sorted({0, *accumulate(map(len, sentence_words))})
    words = list(chain(*sentence_words))
    candidates = {
        (a, b): find_best_match(bigrams(" ".join(words[a:b])))
        for a, b in combinations(offsets, 2)
    }
    accepted = {}
    for (a, b), match in sorted(
        candidates.items(), key=lambda item: item[1], reverse=True
    ):
        overlap = sum(
            max(min(b, d) - max(a, c), 0) for c, d in accepted if accepted[c, d] > match
        )
        if match[0] >= min_similarity and 2 * overlap < b - a:
            accepted[a, b] = match
    matches = [(size, dice, spdx) for dice, size, spdx in accepted.values()]
    _, dice, spdx = max(matches, default=(None, None, None))
    return spdx, dice, sorted({match[2] for match in matches})


@pytest.mark.parametrize("min_similarity", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, min_similarity):
    rng = random.Random(7)

    def add_noise(text):
        # Corrupt the license text with random word deletions, substitutions and insertions.
        rate = rng.choice([0, 0.05, 0.1, 0.2])
        replacements = ([""], ["blah"], ["blah", "more", "words"])
        word_groups = [
            rng.choice(replacements) if rng.random() < rate else [w]
            for w in text.split(" ")
        ]
        return " ".join(word for group in word_groups for word in group)

    texts = [
        add_noise(template.text)
        for template in [*TEMPLATES[:16] * 4, *TEMPLATES[16::3]]
    ]
    result = scan_licenses(
        make_corpus(spark, list(enumerate(texts))), min_similarity=min_similarity
    )
    assert [
        (row.license, row.similarity, row.licenses) for row in sorted(result.collect())
    ] == [reference_license_match(text, min_similarity) for text in texts]


def test_detects_notices_without_false_positives_on_edge_cases(spark):
    body = generate_text("body", 3000)
    license_header = "\n".join(
        f" * {line}" for line in get_license_text("Apache-2.0").split("\n")
    )
    cases = [
        (
            f"MIT License\n\nCopyright (c) 2021 Made-up Author\n\n{get_license_text('MIT')}\n",
            "MIT",
        ),
        (get_license_text("BSD-2-Clause"), "BSD-2-Clause"),
        (get_license_text("BSD-3-Clause").replace("\n", "\r\n"), "BSD-3-Clause"),
        (f"/*\n{license_header}\n */\n\n{body}", "Apache-2.0"),
        (f"{body}\nLICENSED UNDER CC BY-NC 4.0\n{body}", "CC-BY-NC-4.0"),
        (f"{body}. Licensed under CC BY-NC-SA 4.0. {body}", "CC-BY-NC-SA-4.0"),
        (
            "Copyright 2020 Made-up Press. All rights reserved.",
            "LicenseRef-All-Rights-Reserved",
        ),
        ("The pub is licensed under the new act.", None),
    ]
    rows = [
        (n, text) for n, (text, _) in enumerate(cases)
    ] + corpora.make_edge_case_rows()
    actual = scan_licenses(
        corpora.with_conflicting_columns(make_corpus(spark, rows))
    ).collect()
    expected = [spdx for _, spdx in cases] + [None] * len(corpora.make_edge_case_rows())
    assert [row.license for row in actual] == expected
    assert [row.licenses for row in actual] == [
        [spdx] if spdx else [] for spdx in expected
    ]


def test_detects_multiline_licenses_embedded_in_long_text(spark):
    body = fill(generate_text("body", 400), 70)
    spdx_ids = "MIT ISC BSD-2-Clause BSD-3-Clause Apache-2.0 MPL-2.0 GPL-2.0 GPL-3.0 LGPL-3.0".split()
    cases = [
        (text, spdx)
        for spdx in spdx_ids
        for text in (
            f"{body}\n\n{get_license_text(spdx)}\n\n{body}",
            f"{body}\n{fill(get_license_text(spdx), 72)}\n{body}",
            f"{body}\n{fill(get_license_text(spdx), 20, break_long_words=False)}\n{body}",
            f"{body}. {' '.join(get_license_text(spdx).split())} {body}",
        )
    ]
    result = scan_licenses(
        make_corpus(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert [
        (row.license, row.similarity, row.licenses) for row in sorted(result.collect())
    ] == [(spdx, 1.0, [spdx]) for _, spdx in cases]


def test_distinguishes_adjacent_and_repeated_licenses(spark):
    spdx_ids = ["BSD-3-Clause", "BSD-3-Clause", "GPL-2.0", "LGPL-3.0", "MIT"]
    concatenated = "\n".join(fill(get_license_text(spdx), 60) for spdx in spdx_ids)
    inexact = f"Made-up Press\nNearly all rights\nreserved\n{get_license_text('MIT')}"
    docs = make_corpus(
        spark, [(1, concatenated), (2, "All rights\nreserved\n" * 5000), (3, inexact)]
    )
    assert [row.licenses for row in sorted(scan_licenses(docs).collect())] == [
        sorted(set(spdx_ids)),
        ["LicenseRef-All-Rights-Reserved"],
        ["LicenseRef-All-Rights-Reserved", "MIT"],
    ]


def test_supports_custom_templates(spark):
    docs = make_corpus(spark, [(1, "For the club's members only!")])
    templates = [
        Template("Club", "restricted", "for the club's members only"),
        Template("X", "none", ""),
    ]
    assert scan_licenses(docs, templates).first()[2:] == (
        "Club",
        "restricted",
        1.0,
        ["Club"],
    )
    assert scan_licenses(docs, []).first().licenses == []


def test_scan_plan_has_no_shuffle_or_python_udf(spark, sample_dir, capsys):
    scan_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)
