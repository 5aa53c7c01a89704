"""Tests for parsing landed pages and generating column names. Corrupted bodies are synthetic."""

import json
import random
from contextlib import suppress

import pytest
from pyspark.sql.functions import col, transform, transform_values

from leadmart.ingest.columns import CORE_COLUMNS, assign_columns, truncate_column_names
from leadmart.ingest.pages import (
    ALL_PROPERTIES,
    parse_pages,
    value_json_type,
    value_text,
)
from leadmart.ingest.properties import explode_properties
from leadmart.ingest.quarantine import accepted, rejected, validate_pages
from leadmart.operators.sizing import create_local_df
from tests.support import collect_dicts, frame, page, record, collect_tuples


def make_pages_with_values(spark, json_literals):
    """Build one page per JSON literal, each with one record whose only property has that value."""
    bodies = (
        f'{{"results": [{{"properties": {{"p" : {text} }}}}]}}'
        for text in json_literals
    )
    return frame(
        spark, "contact_pages", [page(n, body=body) for n, body in enumerate(bodies)]
    )


def test_numbers_preserve_original_formatting(spark):
    rng = random.Random(0)
    literals = [
        "1.50",
        "2.0",
        "-0",
        "-0.0",
        "1e3",
        "1E+3",
        "0.0001",
        "12345678.5",
        "9" * 45,
        "true",
    ]
    for _ in range(3000):
        number = rng.uniform(-1, 1) * 10 ** rng.randrange(10)
        literals.append(f"{number:.{rng.randrange(4)}f}")
    properties_df = explode_properties(make_pages_with_values(spark, literals))
    assert collect_tuples(properties_df, "page_id", "property_value") == list(
        enumerate(literals)
    )


def test_detects_json_value_types(spark):
    json_like_text = ': 1.50, "q": true} \\'
    expected = {
        "12": ("integer", "12"),
        "9" * 45: ("integer", "9" * 45),
        "2.0": ("float", "2.0"),
        "1e3": ("float", "1e3"),
        "false": ("boolean", "false"),
        "null": ("null", None),
        '"12"': ("string", "12"),
        '"true"': ("string", "true"),
        json.dumps(json_like_text): ("string", json_like_text),
        json.dumps('é\U0001f697"\n' * 20_000): ("string", 'é\U0001f697"\n' * 20_000),
    }
    properties_df = explode_properties(
        make_pages_with_values(spark, expected), mark_bare_values=True
    )
    value = col("property_value")
    actual = collect_tuples(
        properties_df, "page_id", value_json_type(value), value_text(value)
    )
    assert [row[1:] for row in actual] == list(expected.values())


@pytest.mark.parametrize("options", [(), (ALL_PROPERTIES,), (ALL_PROPERTIES, True)])
def test_body_must_be_single_json_object_with_results_array(spark, options):
    valid = '{"results": [{"id": "1", "properties": {"p": 1.50}}], "total": [1, {"deep": null}]}'
    valid_bodies = [valid, f" \n{valid}\r\n", '{"results": [], "paging": null}']
    invalid_bodies = [
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"results": null}',
        '{"results": 1.0}',
        valid[:-1],
    ]
    invalid_bodies += [
        valid + valid,
        f"{valid},{valid}",
        valid + "]}",
        valid + " x",
        f"[{valid}]",
    ]
    invalid_bodies += [
        valid.replace("1.50", token) for token in ("01.50", "1.", "NaN", "'a'", "True")
    ]
    pages = [
        page(page_id, body=body)
        for page_id, body in enumerate(valid_bodies + invalid_bodies)
    ]
    parsed_df = parse_pages(frame(spark, "contact_pages", pages), *options)
    assert collect_tuples(parsed_df.where("results IS NOT NULL"), "page_id") == [
        (0,),
        (1,),
        (2,),
    ]


def reference_parse_page(body):
    """Return each record's properties as (name, text) pairs, or None if the page is malformed.

    Raises on well-formed JSON that the API never sends, such as an object with duplicate keys.
    """

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise KeyError(pairs)
        return dict(pairs)

    try:
        document = json.loads(body)
    except ValueError:
        return None
    if not isinstance(document, dict) or not isinstance(document.get("results"), list):
        return None
    document = json.loads(
        body, parse_int=str, parse_float=str, object_pairs_hook=reject_duplicate_keys
    )
    bool_literals = {True: "true", False: "false"}
    return [
        [
            (name, bool_literals.get(value, value))
            for name, value in result["properties"].items()
        ]
        for result in document["results"]
    ]


@pytest.mark.parametrize("mark_bare_values", [False, True])
def test_parsing_fuzzed_pages_matches_python_reference(spark, mark_bare_values):
    rng = random.Random(0)
    valid_body = (
        r'{"results":[{"properties":{"a":1.5,"b":"x\":2,\\","c":true}},'
        r'{"properties":{"d":-10,"e":null,":":": 3}"},"x":[0,{"y":false}]}],"total":2e1}'
    )
    expected = {}
    for _ in range(20_000):
        chars = list(valid_body)
        for _ in range(rng.randrange(1, 3)):
            position = rng.randrange(len(chars) + 1)
            noise = rng.choices(
                '{}[]",:\\ \n\t\x00\ufeff0159.eE-+tu/', k=rng.randrange(2)
            )
            chars[position : position + rng.randrange(2)] = noise
        body = "".join(chars)
        with suppress(AttributeError, KeyError, TypeError):
            expected[body] = reference_parse_page(body)

    def stringify_properties(result):
        return transform_values(
            result["properties"], lambda _, value: value_text(value)
        )

    pages_df = frame(
        spark, "contact_pages", [page(n, body=body) for n, body in enumerate(expected)]
    )
    parsed_df = parse_pages(pages_df, ALL_PROPERTIES, mark_bare_values)
    assert (
        dict(
            collect_tuples(
                parsed_df, "body", transform("results", stringify_properties)
            )
        )
        == expected
    )


def test_every_record_is_accepted_or_rejected_with_raw_json(spark):
    records = [
        record("a"),
        record("", unlisted=7),
        record("c", updated=""),
        record("d", None),
    ]
    pages = [
        page(1, *records),
        page(2),
        page(3, http_status=None),
        page(4, body="<html>"),
    ]
    validated_df = validate_pages(frame(spark, "contact_pages", pages))
    assert collect_tuples(accepted(validated_df), "id") == [("a",), ("d",)]
    assert collect_tuples(rejected(validated_df).drop("raw")) == [
        (1, 1, "", "missing_id", None),
        (1, 2, "c", "bad_updated_at", ""),
        (3, None, None, "http_error", None),
        (4, None, None, "bad_body", None),
    ]
    raw_payloads = [row[-1] for row in collect_tuples(rejected(validated_df))]
    assert [json.loads(text) for text in raw_payloads[:2]] == records[1:3]
    assert raw_payloads[2:] == ['{"results": []}', "<html>"]


PROPERTY_NAMES = [
    "email",
    "Email",
    "ID",
    "createdAt",
    "a.b c",
    "x" * 63,
    "x" * 64,
    "X" * 300,
    "x" * 301,
]
PROPERTY_NAMES += ["\U0001f697" * 64, "\U0001f697" * 65]


def test_truncated_column_names_are_unique_and_only_renamed_on_collision(spark):
    # Add a property whose name collides with another property's generated column name.
    names = [*PROPERTY_NAMES, assign_columns(PROPERTY_NAMES, 63)["email"]]
    rows = collect_dicts(
        truncate_column_names(
            create_local_df(spark, zip(names * 2), "property_name string")
        )
    )
    for max_length in (63, 300):
        rows_by_name = {
            row["property_name"]: row for row in rows if row["name_cap"] == max_length
        }
        columns = {row["column_name"].lower() for row in rows_by_name.values()}
        assert len(columns - set(CORE_COLUMNS)) == len(names)
        for name, row in rows_by_name.items():
            prefix = name[:max_length]
            rank = (
                sorted(
                    n for n in names if n[:max_length].lower() == prefix.lower()
                ).index(name)
                + 1
            )
            assert (row["cut_name"], row["was_cut"], row["clash_rank"]) == (
                prefix,
                prefix != name,
                rank,
            )
            assert len(row["column_name"]) <= max_length
            assert (row["column_name"] == prefix) == (
                rank == 1 and prefix.lower() not in CORE_COLUMNS
            )


def test_loads_and_report_assign_same_column_names(spark):
    report_df = truncate_column_names(
        create_local_df(spark, zip(PROPERTY_NAMES), "property_name string"), [63]
    )
    assert dict(
        collect_tuples(report_df, "property_name", "column_name")
    ) == assign_columns(PROPERTY_NAMES, 63)
