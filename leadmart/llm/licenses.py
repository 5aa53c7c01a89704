"""Detect licence texts and notices using the Dice coefficient over word bigrams.

The scan is a single projection of built-in SQL functions with the templates inlined as literals,
so it needs no shuffle and runs no Python on the executors.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_remove,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from leadmart.functions.text import struct_of
from leadmart.llm import documents
from leadmart.llm.documents import KEY
from leadmart.llm.license_templates import TEMPLATES, Template

# Matches statements such as "copyright (c) 2020 jane doe", which vary between copies of a licence.
_COPYRIGHT_HOLDER = r"copyright[ (c)©]{1,8}\d{4}[^.\n]{0,80}+"

_WORD_DELIMITER = r"[^\p{L}\p{N}]+"
_SENTENCE_DELIMITER = r"[.!?] |\n"

_TEMPLATE_TYPE = "array<struct<license: string, terms: string, bigrams: array<bigint>>>"
_RUNS_TYPE = (
    "array<struct<first: int, last: int,"
    " match: struct<similarity: double, size: int, license: string, terms: string>>>"
)


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return each row's `KEY`, best match (`license`, `terms`, `similarity`) and all `licenses`.

    Matching ignores case, punctuation and copyright holders. To find notices inside long documents,
    the text is split at sentence and line boundaries. Each run of consecutive segments, from a
    single segment to the whole text, is matched to its most similar template if the similarity is
    at least `min_similarity`. Because part of one licence may resemble another, a run is suppressed
    if higher-ranked, unsuppressed runs overlap at least half of its words. The best match is the
    one with the longest template, with ties broken by similarity, then identifier, both descending.

    Documents without a match, including null or empty texts, get nulls and an empty list. Each row
    is processed independently and without truncation, even if its id is null or duplicated. Extra
    columns are ignored, and empty input produces no rows.
    """
    template_records = _template_bigrams(docs_df.sparkSession, templates)
    templates_col = from_json(lit(json.dumps(template_records)), _TEMPLATE_TYPE)
    bigram_literals = ", ".join(
        sorted({f"{b}L" for template in template_records for b in template["bigrams"]})
    )

    known_bigrams = expr(
        f"filter(bigrams, bigram -> bigram IN ({bigram_literals or 'NULL'}))"
    )
    matches = _let(
        _let(
            known_bigrams,
            lambda bigrams: _filter_candidate_templates(
                bigrams, templates_col, min_similarity
            ),
        ),
        lambda candidates: when(
            size(candidates) > 0,
            _match_sentence_runs(col("text"), candidates, min_similarity),
        ).otherwise(array()),
    )
    sortable_matches = transform(
        "matches",
        lambda m: struct_of(size=m["size"], similarity=m["similarity"], match=m),
    )
    best_match = array_max(sortable_matches)["match"]
    return (
        documents.select_keyed_texts(docs_df)
        .withColumn("text", _normalize_text(col("text")))
        .withColumn("bigrams", _let(_split_words(col("text")), _hash_bigrams))
        .select(*KEY, matches.alias("matches"))
        .select(
            *KEY,
            *(
                best_match[name].alias(name)
                for name in ("license", "terms", "similarity")
            ),
            sort_array(array_distinct("matches.license")).alias("licenses"),
        )
    )


def _template_bigrams(spark: SparkSession, templates: Sequence[Template]) -> list[dict]:
    """Compute each template's bigram hashes with the same expressions used for documents."""
    templates_json = lit(json.dumps([template._asdict() for template in templates]))
    schema = "array<struct<license: string, terms: string, text: string>>"
    templates_df = spark.range(1, numPartitions=1).select(
        inline(from_json(templates_json, schema))
    )
    words_df = templates_df.withColumn(
        "words", _split_words(_normalize_text(col("text")))
    )
    bigrams_df = words_df.select(
        "license", "terms", _hash_bigrams(col("words")).alias("bigrams")
    )
    return [row.asDict() for row in bigrams_df.collect()]


def _normalize_text(text: Column) -> Column:
    return regexp_replace(lower(text), _COPYRIGHT_HOLDER, "")


def _split_words(text: Column) -> Column:
    return array_remove(split(text, _WORD_DELIMITER), "")


def _hash_bigrams(words: Column) -> Column:
    """Return the distinct word bigrams as 64-bit hashes."""
    next_words = F.slice(words, 2, size(words))
    return array_distinct(
        transform(next_words, lambda word, i: xxhash64(words[i], word))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so that it is evaluated once, however often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _stretch(values: Column, first: Column, last: Column) -> Column:
    """Return elements `first` to `last` inclusive, avoiding the full array copy made by `slice`."""
    return transform(sequence(first, last), lambda i: values[i])


def _filter_candidate_templates(
    bigrams: Column, templates: Column, min_similarity: float
) -> Column:
    """Keep the templates for which some subset of `bigrams` could reach `min_similarity`."""

    def meets_threshold(n_shared: Column, template: Column) -> Column:
        return (
            try_divide(2 * n_shared, n_shared + size(template["bigrams"]))
            >= min_similarity
        )

    def is_candidate(template: Column) -> Column:
        n_shared = size(array_intersect(template["bigrams"], bigrams))
        return meets_threshold(size(bigrams), template) & _let(
            n_shared, lambda n: meets_threshold(n, template)
        )

    return F.filter(templates, is_candidate)


def _match_sentence_runs(
    text: Column, templates: Column, min_similarity: float
) -> Column:
    """Match sentence runs to templates and resolve overlaps. A newline also ends a sentence."""
    tokenized = transform(split(text, _SENTENCE_DELIMITER), _split_words)
    sentence_words = F.filter(tokenized, lambda words: size(words) > 0)
    template_bigrams = array_distinct(flatten(templates["bigrams"]))

    def find_matches(sentences: Column) -> Column:
        def match_from_sentence(sentence: Column, first: Column) -> Column:
            runs = _match_runs_from(sentences, first, templates, min_similarity)
            return when(size(sentence["opening"]) > 0, runs).otherwise(array())

        return _let(
            transform(sentences, match_from_sentence),
            lambda runs: _resolve_overlaps(runs, sentences),
        )

    return _let(
        _let(
            template_bigrams,
            lambda bigrams: _let(
                sentence_words, lambda words: _build_sentence_features(words, bigrams)
            ),
        ),
        find_matches,
    )


def _build_sentence_features(
    sentence_words: Column, template_bigrams: Column
) -> Column:
    """Compute the word count and bigrams that each sentence contributes to a run.

    A sentence contributes `own` when it starts a run, and otherwise `joined`, which includes the
    bigram linking it to the previous sentence. Dropping a first or last sentence that contributes
    no template bigram cannot lower a run's similarity. `opening` holds the template bigrams it
    contributes as the first sentence, and `closes` is true if it contributes any as the last.
    """

    def build_features(words: Column, i: Column) -> Column:
        prev_word = coalesce(F.slice(get(sentence_words, i - 1), -1, 1), array())
        next_word = coalesce(F.slice(get(sentence_words, i + 1), 1, 1), array())
        return _let(
            _let(concat(prev_word, words), _hash_bigrams),
            lambda joined_bigrams: struct_of(
                n_words=size(words),
                own=_hash_bigrams(words),
                joined=joined_bigrams,
                opening=array_intersect(
                    template_bigrams, _let(concat(words, next_word), _hash_bigrams)
                ),
                closes=arrays_overlap(joined_bigrams, template_bigrams),
            ),
        )

    return transform(sentence_words, build_features)


def _match_runs_from(
    sentences: Column, first: Column, templates: Column, min_similarity: float
) -> Column:
    """Return a (`first`, `last`, `match`) struct for each matching run starting at `first`."""
    max_template_size = array_max(
        transform(templates, lambda template: size(template["bigrams"]))
    )

    def exceeds_size_limit(bigrams: Column) -> Column:
        return (
            2 * max_template_size / (max_template_size + size(bigrams)) < min_similarity
        )

    def can_stop_at(length: Column) -> Column:
        """Check whether runs longer than `length` can be skipped.

        They can if they would pass the end of the text, be too large for any template, or score at
        least as well without their first sentence.
        """
        later_sentences = _stretch(sentences, first + 2, first + length - 1)
        later_bigrams = array_distinct(flatten(later_sentences["joined"]))
        opening_bigrams = sentences[first]["opening"]
        return (first + length >= size(sentences)) | _let(
            later_bigrams,
            lambda seen: exceeds_size_limit(seen)
            | (size(array_except(opening_bigrams, seen)) == 0),
        )

    def extend_run(run: Column, last: Column) -> Column:
        added_bigrams = when(last == first, sentences[last]["own"]).otherwise(
            sentences[last]["joined"]
        )

        def score_run(bigrams: Column) -> Column:
            should_score = sentences[last]["closes"] & (
                size(bigrams) > size(run["bigrams"])
            )
            match = when(
                should_score, _best_template(bigrams, templates, min_similarity)
            )
            matched_runs = array(struct_of(first=first, last=last, match=match))
            matched_runs = F.filter(matched_runs, lambda r: r["match"].isNotNull())
            return struct_of(bigrams=bigrams, found=concat(run["found"], matched_runs))

        extended_run = _let(array_union(run["bigrams"], added_bigrams), score_run)
        return when(exceeds_size_limit(run["bigrams"]), run).otherwise(extended_run)

    max_length = aggregate(
        lit([2**power for power in range(2, 31)]),
        lit(None).cast("int"),
        lambda acc, length: coalesce(acc, when(can_stop_at(length), length)),
    )
    end_indices = sequence(first, least(first + max_length, size(sentences)) - 1)
    empty_run = struct_of(
        bigrams=array().cast("array<bigint>"), found=array().cast(_RUNS_TYPE)
    )
    return aggregate(end_indices, empty_run, extend_run)["found"]


def _resolve_overlaps(runs_by_start: Column, sentences: Column) -> Column:
    """Return the matches left after non-maximum suppression of overlapping runs.

    A run can only be suppressed by higher-ranked runs that are themselves retained.
    """

    def suppression_step(state: Column, _: Column) -> Column:
        runs = state["runs"]

        def update_state(confirmed_runs: Column) -> Column:
            converged = size(flatten(confirmed_runs)) == size(flatten(runs))
            return struct_of(
                runs=_drop_suppressed_runs(runs, confirmed_runs, sentences),
                settled=converged,
            )

        next_state = _let(_drop_suppressed_runs(runs, runs, sentences), update_state)
        return when(state["settled"], state).otherwise(next_state)

    # Each iteration resolves at least the runs with the highest-ranked unresolved match.
    iterations = array_distinct(flatten(runs_by_start)["match"])
    initial_state = struct_of(
        runs=runs_by_start.cast(f"array<{_RUNS_TYPE}>"), settled=lit(False)
    )
    return flatten(aggregate(iterations, initial_state, suppression_step)["runs"])[
        "match"
    ]


def _drop_suppressed_runs(
    runs_by_start: Column, suppressors_by_start: Column, sentences: Column
) -> Column:
    """Keep runs whose total overlap with higher-ranked suppressors is under half of their words."""

    def count_words(first: Column, last: Column) -> Column:
        word_counts = _stretch(sentences, first, last)["n_words"]
        return aggregate(
            word_counts, lit(0).cast("long"), lambda acc, count: acc + count
        )

    def is_retained(run: Column, max_span: Column) -> Column:
        first, last = run["first"], run["last"]

        def subtract_overlap(margin: Column, other: Column) -> Column:
            n_shared = count_words(
                greatest(first, other["first"]), least(last, other["last"])
            )
            should_subtract = (
                (margin > 0)
                & (other["last"] >= first)
                & (other["match"] > run["match"])
            )
            return when(should_subtract, margin - 2 * n_shared).otherwise(margin)

        earliest_start = greatest(first - max_span, lit(0))
        nearby_runs = flatten(_stretch(suppressors_by_start, earliest_start, last))
        return aggregate(nearby_runs, count_words(first, last), subtract_overlap) > 0

    def filter_runs(max_span: Column) -> Column:
        return transform(
            runs_by_start,
            lambda runs: F.filter(runs, lambda r: is_retained(r, max_span)),
        )

    spans = transform(
        flatten(suppressors_by_start), lambda run: run["last"] - run["first"]
    )
    return _let(array_max(spans), filter_runs)


def _best_template(bigrams: Column, templates: Column, min_similarity: float) -> Column:
    """Return the best template match, or null if none reaches `min_similarity`.

    An intersection is no larger than the smaller set, so templates of a very different size are
    pruned before scoring.
    """

    def compute_dice(n_shared: Column, template: Column) -> Column:
        return 2 * n_shared / (size(bigrams) + size(template["bigrams"]))

    def passes_size_filter(template: Column) -> Column:
        max_shared = least(size(bigrams), size(template["bigrams"]))
        return compute_dice(max_shared, template) >= min_similarity

    def score_template(template: Column) -> Column:
        return struct_of(
            similarity=compute_dice(
                size(array_intersect(bigrams, template["bigrams"])), template
            ),
            size=size(template["bigrams"]),
            license=template["license"],
            terms=template["terms"],
        )

    matches = transform(F.filter(templates, passes_size_filter), score_template)
    return array_max(
        F.filter(matches, lambda match: match["similarity"] >= min_similarity)
    )
