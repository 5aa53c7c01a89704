"""Tests for loads across runs: watermarks, failure recovery, schema evolution and version ordering."""

import logging
from pathlib import Path

import pytest

from leadmart.contacts import jobs as contacts
from leadmart.ingest import jobs as ingest
from leadmart.ingest.columns import get_text_columns
from leadmart.ingest.progress import get_unprocessed_pages
from leadmart.ingest.raw_table import parse_records
from leadmart.leads.checks import MalformedValueError
from leadmart.plans.jobs import daily_refresh
from leadmart.sources.warehouse import Warehouse
from tests.support import (
    at,
    catalogue,
    collect_dicts,
    get_executed_plan,
    write_sources,
    page,
    record,
    settings,
    stop_before_commit,
    stored,
    collect_tuples,
    version,
)


@pytest.fixture
def folders(spark, source_dir, warehouse_dir):
    """Seed one existing contact, two valid records and two rejects, and return the job arguments."""
    records = [
        record("old", "2025-05-01", utm_campaign="moved", crm_team_id="t"),
        record("new", "2025-05-09", utm_campaign="moved", crm_team_id="t"),
        record(None),
    ]
    write_sources(
        source_dir,
        contact_versions=[
            version("old", "2025-05-01", 900, utm_campaign="first", fax="1")
        ],
        contact_pages=[page(1, *records, after="next"), page(2, http_status=500)],
        contact_properties=catalogue("utm_campaign", "crm_team_id"),
        pull_state=[{"state_key": "contacts_search", "high_water": "2025-05-01"}],
        owners=[],
    )
    return spark, source_dir, warehouse_dir


@pytest.fixture
def table(spark, warehouse_dir):
    return lambda name: stored(spark, warehouse_dir, name)


@pytest.mark.parametrize(
    "stop_at",
    [
        "contact_quarantine",
        "contact_versions",
        "pull_state_contacts_search",
        "team_performance",
    ],
)
def test_daily_refresh_recovers_from_failure_at_any_commit(folders, table, stop_at):
    with stop_before_commit(stop_at):
        daily_refresh(*folders)
    assert collect_tuples(daily_refresh(*folders), "utm_campaign", "num_leads") == [
        ("moved", 2)
    ]
    assert collect_tuples(table("team_performance"), "team_id", "total_leads") == [
        ("t", 2)
    ]
    assert collect_tuples(table("contact_versions"), "id") == [
        ("new",),
        ("old",),
        ("old",),
    ]
    assert collect_tuples(table("contact_quarantine"), "reason") == [
        ("http_error",),
        ("missing_id",),
    ]
    watermark = collect_tuples(table("pull_state_contacts_search"), "high_water")
    assert watermark == [("2025-05-09T00:00:00.000000Z",)]


def test_incremental_load_resumes_from_watermark(folders, source_dir, table, caplog):
    first_load_df = ingest.load_contacts_incremental(*folders, until=at("2025-05-09"))
    assert collect_tuples(first_load_df, "id", "slice_no", "new_mark") == [
        ("old", 0, at("2025-05-01"))
    ]

    write_sources(
        source_dir,
        contact_pages=[page(3, record("behind", "2025-04-30"), record("at the mark"))],
    )
    with caplog.at_level(logging.INFO, "leadmart"):
        second_load_df = ingest.load_contacts_incremental(*folders)
    assert collect_tuples(second_load_df, "id", "slice_no") == [
        ("at the mark", 0),
        ("new", 1),
    ]
    assert "Inserted 2 records" in caplog.messages

    assert (
        ingest.load_contacts_incremental(*folders, until=at("2025-01-01")).count() == 0
    )
    assert collect_dicts(table("pull_state_contacts_search"))[0][
        "high_water"
    ].startswith("2025-05-09")


def test_parses_only_new_pages_and_pages_with_deferred_records(folders, source_dir):
    def get_unprocessed_page_ids():
        warehouse = Warehouse(*folders)
        pages_df = get_unprocessed_pages(
            warehouse.read("contact_pages"), warehouse.table("settled_pages")
        )
        return collect_tuples(pages_df, "page_id")

    ingest.load_contacts_incremental(*folders, until=at("2025-05-09"))
    assert get_unprocessed_page_ids() == [(1,)]
    write_sources(source_dir, contact_pages=[page(0, record("landed out of turn"))])
    assert get_unprocessed_page_ids() == [(0,), (1,)]
    loaded_df = ingest.load_contacts_incremental(*folders)
    assert collect_tuples(loaded_df, "id") == [("landed out of turn",), ("new",)]
    assert get_unprocessed_page_ids() == []


@pytest.mark.parametrize("later_page", [8, 2**63 - 1], ids=["near", "far"])
def test_timestamp_ties_resolve_to_last_ingested_version(
    folders, source_dir, later_page
):
    def make_update(campaign):
        return record(
            "old", "2025-05-01", hs_lastmodifieddate="2025-05-09", utm_campaign=campaign
        )

    def load_and_get_campaign(load):
        load(*folders)
        return dict(
            collect_tuples(contacts.clean_contacts(*folders), "id", "utm_campaign")
        )["old"]

    earlier_page = page(-7, make_update("a"), make_update("b"), make_update("c"))
    write_sources(
        source_dir,
        contact_pages=[
            page(later_page, make_update("d"), make_update("last")),
            earlier_page,
        ],
    )
    assert load_and_get_campaign(ingest.load_contacts_incremental) == "last"
    write_sources(source_dir, contact_pages=[page(5, make_update("loaded later"))])
    assert load_and_get_campaign(ingest.load_contacts_incremental) == "loaded later"
    assert load_and_get_campaign(ingest.load_contacts_full) == "last"


def test_schema_evolution_preserves_property_to_column_mapping(
    folders, source_dir, table
):
    def add_property(page_id, name):
        source_page = page(page_id, record(name[-1], **{name: name[-1]}))
        write_sources(
            source_dir, contact_properties=catalogue(name), contact_pages=[source_page]
        )
        return dict(
            collect_tuples(ingest.evolve_raw_schema(*folders), "source_name", "origin")
        )

    old_prop = "q" * 300 + "z"
    new_prop = "q" * 300 + "a"
    assert add_property(3, old_prop)[old_prop] == "added"
    origins = add_property(4, new_prop)
    assert (origins[old_prop], origins[new_prop], origins["fax"]) == (
        "kept",
        "added",
        "retired",
    )

    raw_df = table("contact_versions")
    columns = get_text_columns(raw_df.schema)
    assert columns[old_prop] == "q" * 300 and len(columns[new_prop]) == 300
    rows = collect_tuples(
        raw_df.where("id IN ('a', 'z') OR fax = '1'"),
        "id",
        columns[old_prop],
        columns[new_prop],
    )
    assert rows == [
        ("a", None, "a"),
        ("old", None, None),
        ("z", "z", None),
        ("z", "z", None),
    ]

    ingest.evolve_raw_schema(*folders)
    assert table("contact_versions").schema == raw_df.schema
    assert table("contact_versions").count() == raw_df.count() + 4


def test_full_load_supports_thousands_of_properties(spark, source_dir):
    names = [f"question {number}" for number in range(2000)]
    source_page = page(1, record("a", **dict.fromkeys(names[::4], "yes")))
    write_sources(
        source_dir, contact_pages=[source_page], contact_properties=catalogue(*names)
    )
    loaded_df = ingest.load_contacts_full(spark, source_dir)
    assert collect_tuples(loaded_df, "filled", "filled_chars") == [(500, 1500)]


@pytest.mark.parametrize("name", ["load_contacts_full", "load_contacts_inferred"])
def test_handles_property_names_that_collide_with_reserved_columns(
    spark, source_dir, name
):
    names = [
        "",
        "id",
        "createdAt",
        "load_seq",
        "record_no",
        "hs_lastmodifieddate",
        "properties",
    ]
    names += ["_fault", "reason", "bad_value", "raw"]
    source_page = page(1, record("a") | {"properties": dict.fromkeys(names, "12")})
    write_sources(
        source_dir, contact_pages=[source_page], contact_properties=catalogue(*names)
    )
    loaded_df = getattr(ingest, name)(spark, source_dir)
    assert collect_tuples(loaded_df, "id", "record_no", "filled") == [
        ("a", 0, len(names))
    ]


def test_modified_time_filter_is_pushed_down_to_parsed_records_scan(folders):
    warehouse = Warehouse(*folders)
    records_df, _ = parse_records(
        warehouse, warehouse.read("contact_pages"), ["utm_campaign"]
    )
    recent_df = records_df.where(
        "hs_lastmodifieddate >= TIMESTAMP '2025-05-05T00:00:00Z'"
    )
    assert collect_tuples(recent_df, "id", "utm_campaign") == [("new", "moved")]
    with settings(warehouse.spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(hs_lastmodifieddate" in get_executed_plan(recent_df)


def test_creates_raw_table_if_missing(spark, source_dir, warehouse_dir, table):
    source_page = page(1, record("a", email="a@x.example", unlisted="dropped"))
    write_sources(source_dir, contact_pages=[source_page], contact_properties=[])
    assert ingest.load_contacts_full(spark, source_dir, warehouse_dir).count() == 0

    write_sources(source_dir, contact_properties=catalogue("email"))
    ingest.load_contacts_full(spark, source_dir, warehouse_dir)
    assert collect_tuples(table("contact_versions"), "id", "email") == [
        ("a", "a@x.example")
    ]
    assert "unlisted" not in table("contact_versions").columns


def test_new_warehouse_requires_only_pages_catalogue_and_owners(spark, source_dir):
    source_page = page(1, record("a", utm_campaign="spring"))
    properties = catalogue("utm_campaign")
    write_sources(
        source_dir,
        contact_pages=[source_page],
        contact_properties=properties,
        owners=[],
    )
    marketing_df = daily_refresh(spark, source_dir)
    assert collect_tuples(marketing_df, "utm_campaign", "num_leads") == [("spring", 1)]


def test_inferred_schema_is_enforced_on_later_loads(
    spark, source_dir, warehouse_dir, table
):
    job_args = spark, source_dir, warehouse_dir
    sample = record("a", miles=10, price=2.5, opted=True, note=None)
    empty_pages = [page(page_id) for page_id in range(10, 40)]
    write_sources(
        source_dir, contact_pages=[*empty_pages, page(40, sample, after="more")]
    )
    with stop_before_commit("pull_state_contacts"):
        ingest.load_contacts_inferred(*job_args)
    assert collect_tuples(ingest.load_contacts_inferred(*job_args), "id") == [("a",)]

    valid_record = record(
        "b", "2025-05-02", miles=" 7 ", price="1e2", opted=False, note=1.5, other=1
    )
    invalid_records = [record("c", miles="far"), record("d", opted="true")]
    write_sources(
        source_dir,
        contact_pages=[page(1, *invalid_records, valid_record, after="further")],
    )
    assert collect_tuples(ingest.load_contacts_inferred(*job_args), "id") == [("b",)]

    loaded_df = table("inferred_contacts")
    assert "other" not in loaded_df.columns
    assert collect_tuples(loaded_df, "id", "miles", "price", "opted", "note") == [
        ("a", 10, 2.5, 1, None),
        ("b", 7, 100.0, 0, "1.5"),
    ]
    quarantined_df = table("inferred_contact_quarantine")
    assert collect_tuples(quarantined_df, "id", "bad_value") == [
        ("c", "far"),
        ("d", "true"),
    ]
    state = collect_tuples(table("pull_state_contacts"))
    assert state == [("contacts", "further", "2025-05-02T00:00:00.000000Z")]


def test_upsert_is_atomic_and_idempotent(folders, source_dir, table):
    merged_df = contacts.upsert_current_contacts(*folders)
    assert collect_tuples(merged_df, "id", "merge_action") == [
        ("new", "inserted"),
        ("old", "updated"),
    ]

    write_sources(
        source_dir,
        contact_pages=[page(3, record("new", "2025-06-01", utm_campaign="again"))],
    )
    rows_before = collect_tuples(table("current_contacts"))
    with stop_before_commit("current_contacts"):
        contacts.upsert_current_contacts(*folders)
    assert collect_tuples(table("current_contacts")) == rows_before
    for _ in range(2):
        merged_df = contacts.upsert_current_contacts(*folders)
        assert collect_tuples(merged_df, "id", "utm_campaign") == [
            ("new", "again"),
            ("old", "moved"),
        ]


def test_compaction_preserves_current_contacts(
    spark, awkward_dir, warehouse_dir, table
):
    before_df = contacts.clean_contacts(spark, awkward_dir, warehouse_dir)
    compacted_df = contacts.compact_raw_contacts(spark, awkward_dir, warehouse_dir)
    after_df = contacts.clean_contacts(spark, awkward_dir, warehouse_dir)
    assert table("contact_versions").count() == compacted_df.count()
    assert after_df.columns == before_df.columns
    assert collect_tuples(after_df) == collect_tuples(before_df)


def test_compaction_and_reload_preserve_current_contacts(folders, source_dir):
    def get_current_campaign():
        return dict(
            collect_tuples(contacts.clean_contacts(*folders), "id", "utm_campaign")
        )["tied"]

    updates = (record("tied", utm_campaign=campaign) for campaign in "XXY")
    write_sources(source_dir, contact_pages=[page(3, *updates)])
    ingest.load_contacts_full(*folders)
    contacts.compact_raw_contacts(*folders)
    assert get_current_campaign() == "Y"
    ingest.load_contacts_full(*folders)
    assert get_current_campaign() == "Y"


def test_includes_source_files_added_after_compaction(folders, source_dir, table):
    contacts.compact_raw_contacts(*folders)
    write_sources(source_dir, contact_versions=[version("late", "2025-01-01", 901)])
    assert collect_tuples(table("contact_versions"), "id") == [("late",), ("old",)]
    contacts.compact_raw_contacts(*folders)
    assert collect_tuples(table("contact_versions"), "id") == [("late",), ("old",)]


@pytest.mark.parametrize(
    "load", [ingest.load_contacts_incremental, ingest.load_contacts_full]
)
def test_load_with_empty_catalogue_is_noop(spark, source_dir, warehouse_dir, load):
    job_args = spark, source_dir, warehouse_dir
    write_sources(
        source_dir,
        contact_versions=[version("a", "2025-01-01", 1, utm_campaign="old")],
        contact_pages=[page(1, record("a", utm_campaign="new"), record(None))],
        contact_properties=[],
        owners=[],
    )
    assert load(*job_args).count() == 0
    assert not Path(warehouse_dir).exists()
    assert collect_tuples(daily_refresh(*job_args), "utm_campaign") == [("old",)]

    write_sources(source_dir, contact_properties=catalogue("utm_campaign"))
    assert collect_tuples(load(*job_args), "id") == [("a",)]


def test_reload_backfills_new_property(folders, source_dir):
    write_sources(
        source_dir, contact_pages=[page(3, record("owner", vehicle_mileage=12))]
    )
    ingest.load_contacts_full(*folders)
    write_sources(source_dir, contact_properties=catalogue("vehicle_mileage"))
    report_df = ingest.evolve_raw_schema(*folders).where(
        "source_name = 'vehicle_mileage'"
    )
    assert collect_tuples(report_df, "origin", "old_filled", "new_filled") == [
        ("added", 0, 1)
    ]
    current_df = contacts.clean_contacts(*folders)
    assert dict(collect_tuples(current_df, "id", "vehicle_mileage"))["owner"] == "12"


def test_empty_first_run_defers_schema_inference(
    spark, source_dir, warehouse_dir, table
):
    job_args = spark, source_dir, warehouse_dir
    write_sources(
        source_dir, contact_pages=[page(1, http_status=500), page(2, after="c")]
    )
    assert ingest.load_contacts_inferred(*job_args).count() == 0
    write_sources(
        source_dir,
        contact_pages=[page(3, record("a", miles=1, colour="red"), after="d")],
    )
    assert collect_tuples(ingest.load_contacts_inferred(*job_args), "id", "filled") == [
        ("a", 3)
    ]

    warehouse = Warehouse(*job_args)
    progress_table = warehouse.table("inferred_contact_pages")
    assert get_unprocessed_pages(
        warehouse.read("contact_pages"), progress_table
    ).isEmpty()
    assert ingest.load_contacts_inferred(*job_args).count() == 0
    assert collect_tuples(table("pull_state_contacts"), "after_cursor") == [("d",)]


def test_state_read_error_fails_run_and_preserves_watermark(
    folders, source_dir, table, tmp_path
):
    ingest.load_contacts_incremental(*folders)
    write_sources(source_dir, contact_pages=[page(3, record("long ago", "2024-02-02"))])
    for file in tmp_path.glob("warehouse/tables/pull_state_*/data/*/*.parquet"):
        # Corrupt the file to simulate a transient read error.
        content = file.read_bytes()
        file.write_bytes(bytes(len(content)))
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            ingest.load_contacts_incremental(*folders)
        file.write_bytes(content)
    assert ingest.load_contacts_incremental(*folders).count() == 0
    assert collect_dicts(table("pull_state_contacts_search"))[0][
        "high_water"
    ].startswith("2025-05-09")


def test_malformed_state_source_falls_back_to_full_load(spark, source_dir):
    write_sources(source_dir, contact_pages=[page(1, record("a", "2021-01-01"))])
    Path(source_dir, "pull_state.parquet").write_text("made up, and no Parquet at all")
    assert collect_tuples(ingest.load_contacts_inferred(spark, source_dir), "id") == [
        ("a",)
    ]


def test_preview_counts_match_next_load(folders, source_dir, table):
    def preview_then_load(until):
        preview_df = ingest.preview_incremental_load(*folders, until=at(until))
        counts = dict(collect_tuples(preview_df, "fate", "records"))
        loaded_df = ingest.load_contacts_incremental(*folders, until=at(until))
        return (
            counts,
            loaded_df.count(),
            table("contact_quarantine").where("record_no >= 0").count(),
        )

    assert preview_then_load("2025-05-05") == (
        {"due": 1, "rejected": 1, "after_end": 1},
        1,
        1,
    )
    write_sources(
        source_dir, contact_pages=[page(3, record("behind", "2025-04-01"), record(""))]
    )
    assert preview_then_load("2025-06-01") == (
        {"due": 1, "rejected": 1, "behind_mark": 1},
        1,
        2,
    )
    assert preview_then_load("2025-06-01") == ({}, 0, 2)


def test_upsert_does_not_rewrite_unchanged_rows(folders, source_dir):
    def get_committed_parts():
        return Warehouse(*folders).table("current_contacts").commit.parts

    contacts.upsert_current_contacts(*folders)
    parts_before = get_committed_parts()
    replayed_record = record("new", "2025-05-09", utm_campaign="moved", crm_team_id="t")
    write_sources(source_dir, contact_pages=[page(3, replayed_record)])
    merged_df = contacts.upsert_current_contacts(*folders)
    assert collect_tuples(merged_df, "id", "merge_action") == [
        ("new", "updated"),
        ("old", "untouched"),
    ]
    assert get_committed_parts() == parts_before


def test_daily_refresh_supports_strict_mode_and_calendar_days(
    folders, source_dir, table, caplog
):
    overnight_timestamps = "2025-05-03T01:00:00Z", "2025-05-02T23:00:00Z"
    source_page = page(
        3, record("odd", *overnight_timestamps, crm_team_id="night", num_notes="many")
    )
    write_sources(
        source_dir,
        contact_pages=[source_page],
        contact_properties=catalogue("num_notes"),
    )
    with pytest.raises(MalformedValueError, match="many"):
        daily_refresh(*folders, strict=True)
    assert not Warehouse(*folders).stored("marketing_performance")

    daily_refresh(*folders, calendar=True)
    assert any(message.startswith("1 malformed values") for message in caplog.messages)
    conversion_days = collect_tuples(
        table("team_performance"), "team_id", "avg_lead_conversion_time"
    )
    assert dict(conversion_days)["night"] == 1


def test_pulls_resume_from_their_cursors(spark, source_dir, warehouse_dir, table):
    def load_pages(*pages):
        write_sources(source_dir, contact_pages=pages)
        return collect_tuples(ingest.load_pulls(spark, source_dir, warehouse_dir))

    may_1, may_2 = at("2025-05-01"), at("2025-05-02")
    assert load_pages(
        page(1, record("a", size=4), record(None), after="b"),
        page(2, request_after="b", http_status=429),
        page(3, record("early"), request_after="c", after="b"),
        page(4, record("stranded"), pull_id=2, request_after="x"),
    ) == [(1, 1, 1, False, "b", may_1), (2, 0, 0, False, None, None)]

    with stop_before_commit("pull_cursors"):
        load_pages(page(5, record("fetched again"), after="b"))
    retry_page = page(
        6, record("b", "2025-05-02"), record("c", "soon"), request_after="b", after="c"
    )
    assert load_pages(retry_page) == [
        (1, 2, 3, True, None, may_2),
        (2, 0, 0, False, None, None),
    ]
    assert load_pages() == [(1, 0, 0, True, None, may_2), (2, 0, 0, False, None, None)]
    loaded_rows = collect_tuples(table("pulled_contacts"), "id", "properties.size")
    assert loaded_rows == [("a", "4"), ("b", None), ("c", None), ("early", None)]
    assert collect_tuples(table("pulled_contact_quarantine"), "page_id") == [(1,), (2,)]
