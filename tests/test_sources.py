"""Tests for every supported source format. All files, including corrupted ones, are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pytest

from leadmart.sources.declared import SourceError, Sources
from tests.support import (
    JOBS,
    at,
    write_sources,
    page,
    record,
    settings,
    stored,
    collect_tuples,
)


def write(source_dir, relative_path, text):
    path = Path(source_dir, relative_path)
    path.parent.mkdir(exist_ok=True)
    path.write_text(text, "utf-8")


def test_errors_name_missing_and_undeclared_sources(spark, source_dir):
    with pytest.raises(SourceError, match="'owners' is missing"):
        Sources(spark, source_dir).read("owners")
    with pytest.raises(SourceError, match="'staff' is not a declared source"):
        Sources(spark, source_dir).read("staff")


def test_rejects_source_missing_declared_columns(spark, source_dir):
    write_sources(source_dir, contact_versions=pa.table({"id": ["1"]}))
    with pytest.raises(SourceError, match="lacks the columns createdat, updatedat"):
        JOBS["clean_contacts"](spark, source_dir)


def test_reads_source_from_json_lines(spark, source_dir):
    write(
        source_dir,
        "owners.jsonl",
        '{"id": "7", "teams": ["North", null]}\n{"id": "8"}\n',
    )
    owners_df = Sources(spark, source_dir).read("owners")
    assert collect_tuples(owners_df, "id", "teams") == [
        ("7", ["North", None]),
        ("8", None),
    ]


@pytest.fixture
def response_files(source_dir):
    first_response = json.loads(
        page(1, record("a", email="a@x.example"), after="c-1")["body"]
    )
    write(
        source_dir, "contact_pages.json/9-1.json", json.dumps(first_response, indent=2)
    )
    write(source_dir, "contact_pages.json/9-2-c-1.json", page(2, record("b"))["body"])
    write(source_dir, "contact_pages.json/10-3.json", '{"results": [{"id": "cut')
    write(
        source_dir,
        "contact_properties.json",
        '[\n{"name": "email", "type": "string"}\n]',
    )
    return source_dir


@pytest.mark.parametrize("name", ["load_contacts_full", "stream_load_pages"])
def test_pages_load_from_one_json_file_per_response(spark, response_files, name):
    loaded_df = JOBS[name](spark, response_files)
    assert collect_tuples(loaded_df, "page_id", "id", "email") == [
        (1, "a", "a@x.example"),
        (2, "b", None),
    ]


@pytest.mark.parametrize("name", ["load_contacts_full", "stream_load_pages"])
def test_page_file_with_invalid_name_is_quarantined(
    spark, response_files, warehouse_dir, name
):
    invalid_names = ["1-2 (copy).json", f"1-{'9' * 20}.json"]
    for file_name in invalid_names:
        write(
            response_files,
            f"contact_pages.json/{file_name}",
            page(2, record("lost"))["body"],
        )
    assert collect_tuples(JOBS[name](spark, response_files, warehouse_dir), "id") == [
        ("a",),
        ("b",),
    ]
    quarantine_df = stored(spark, warehouse_dir, "contact_quarantine").where(
        "reason = 'bad_file_name'"
    )
    assert collect_tuples(quarantine_df, "bad_value") == list(zip(invalid_names))


def test_parses_pull_id_and_cursor_from_file_names(spark, response_files):
    chains_df = JOBS["follow_cursor_chains"](spark, response_files)
    assert collect_tuples(chains_df, "pull_id", "outcome", "pages_walked") == [
        (9, "complete", 2),
        (10, "broken", 0),
    ]


@pytest.mark.parametrize(
    ("state", "loaded"),
    [
        (
            '{"contacts": {"after": "5", "timestamp": "2025-05-02T00:00:00.000Z"}}',
            ["new"],
        ),
        ('{"contacts": {"after": "5", "timest', ["new", "old"]),
    ],
)
def test_reads_watermark_from_state_file(spark, source_dir, state, loaded):
    write(source_dir, "pull_state.json", state)
    write_sources(
        source_dir, contact_pages=[page(1, record("old"), record("new", "2025-05-03"))]
    )
    result_df = JOBS["load_contacts_inferred"](spark, source_dir)
    assert collect_tuples(result_df, "id", "new_mark") == [
        (contact_id, at("2025-05-03")) for contact_id in loaded
    ]


def test_csv_lookup_keeps_first_row_for_duplicate_keys(spark, source_dir):
    lines = [
        "Original Entry,Make,Model",
        '"Arvo, 19""",Arvo,One ',
        '"ARVO, 19""",Belk,Two',
    ]
    write(source_dir, "vehicle_lookup.csv", "\n".join(lines))
    write_sources(
        source_dir, settlements=[{"row_id": 1, "vehicle_entry": ' arvo, 19"'}]
    )
    normalized_df = JOBS["normalize_vehicles"](spark, source_dir)
    assert collect_tuples(normalized_df, "make", "model") == [("Arvo", "One ")]


def test_reads_one_coefficient_set_per_file(spark, source_dir):
    header = "Feature,Coefficient\n"
    write(
        source_dir,
        "coefficient_sets.csv/new.csv",
        header + "Intercept,5\ncat__Make_Arvo,2.5\n",
    )
    write(source_dir, "coefficient_sets.csv/old.csv", header + "Year,2\nModel_nan,-1\n")
    write_sources(
        source_dir, open_cases=[{"case_id": 1, "make": "Arvo", "model_year": 2020}]
    )
    scores_df = JOBS["score_open_cases"](spark, source_dir)
    assert collect_tuples(scores_df) == [
        (1, "new", 7.5, True, False),
        (1, "old", 4039.0, False, True),
    ]


def test_rejects_csv_with_mismatched_header(spark, source_dir):
    write(
        source_dir, "vehicle_lookup.csv", "Make,Model,Original Entry\nArvo,One,arvo\n"
    )
    with pytest.raises(Exception, match="does not conform"):
        Sources(spark, source_dir).read("vehicle_lookup").collect()


SAMPLE_CSV = """Make,Model,Year,Transmission,Engine,Electrical,Brakes,Structural,HVAC,Amount
Arvo,One,2020,1,0,0,0,0,0,1000.5
"Belk, Inc","19"" Two",2021,0,1,0,0,0,0,NA
Arvo,One,twenty,1,0,0,0,0,0,1000
"""


def test_reads_settlements_from_multiline_csv_with_header(spark, source_dir):
    multiline_row = 'Arvo,"Two\nlines",2019.0,1.0,0,0,0,0,0,10.0\n'
    write(source_dir, "settlements.multiline.csv", SAMPLE_CSV + multiline_row)
    settlements_df = Sources(spark, source_dir).read("settlements")
    assert collect_tuples(
        settlements_df, "make", "model", "model_year", "transmission", "amount"
    ) == [
        ("Arvo", "One", None, 1, 1000.0),
        ("Arvo", "One", 2020, 1, 1000.5),
        ("Arvo", "Two\nlines", 2019, 1, 10.0),
        ("Belk, Inc", '19" Two', 2021, 0, None),
    ]


def test_rejects_multiline_values_in_plain_csv(spark, source_dir):
    write(
        source_dir,
        "settlements.csv",
        SAMPLE_CSV + 'Arvo,"Two\nlines",2019,1,0,0,0,0,0,10\n',
    )
    with pytest.raises(ValueError, match="settlements.multiline.csv"):
        Sources(spark, source_dir).read("settlements")


def test_large_csv_is_split_into_multiple_partitions(spark, source_dir):
    write(
        source_dir,
        "settlements.csv",
        SAMPLE_CSV + "Arvo,One,2020,1,0,0,0,0,0,1\n" * 1000,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        settlements_df = Sources(spark, source_dir).read("settlements")
        rows = collect_tuples(
            settlements_df.selectExpr("spark_partition_id()", "row_id")
        )
    assert len({partition_id for partition_id, _ in rows}) > 5
    assert len({row_id for _, row_id in rows}) == 1003


def test_malformed_export_lines_are_quarantined_with_file_name(
    spark, source_dir, warehouse_dir
):
    write(source_dir, "settlement_csv.csv/may.csv", SAMPLE_CSV + '"Arvo,One\n')
    JOBS["import_settlement_csv"](spark, source_dir, warehouse_dir)
    imported_df = stored(spark, warehouse_dir, "imported_settlements")
    assert collect_tuples(imported_df, "line_status", "model") == [
        ("incomplete", '19" Two'),
        ("ok", "One"),
    ]
    quarantine_df = stored(spark, warehouse_dir, "settlement_line_quarantine")
    assert collect_tuples(quarantine_df, "file_name", "line_status", "line_text") == [
        ("may.csv", "bad_number", "Arvo,One,twenty,1,0,0,0,0,0,1000"),
        ("may.csv", "bad_shape", '"Arvo,One'),
    ]
