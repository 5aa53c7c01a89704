"""Tests for model builds: selection, strict mode, failure handling, sort order and SQL access."""

from datetime import UTC

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from leadmart.contacts.current import get_latest_versions
from leadmart.leads.checks import MalformedValueError
from leadmart.leads.jobs import staged_leads
from leadmart.leads.staging import get_current_leads
from leadmart.plans.jobs import build_all_models
from leadmart.plans.models import TABLES, register_views
from leadmart.sources.declared import SourceError
from leadmart.sources.warehouse import Warehouse
from leadmart.teams.performance import team_performance
from tests.support import (
    JOBS,
    make_arrow_table,
    at,
    collect_dicts,
    read_csv_export,
    frame,
    write_sources,
    stop_before_commit,
    stored,
    collect_tuples,
    version,
)


def test_selects_latest_complete_version_per_contact(spark):
    rows = [
        version("tie", "2025-01-01", 2, email="loaded last"),
        version("tie", "2025-01-01", 1, email="loaded first"),
        version("undated", None, 9, email="no time"),
        version("undated", "2020-01-01", 3, email="dated"),
        version("incomplete", "2025-01-02", 5, createdat=None, email="newer"),
        version("incomplete", "2025-01-01", 4, email=None),
        version("never complete", "2025-01-01", 6, createdat=None),
    ]
    latest_df = get_latest_versions(frame(spark, "contact_versions", rows * 2))
    assert collect_tuples(latest_df, "id", "email") == [
        ("incomplete", None),
        ("tie", "loaded last"),
        ("undated", "dated"),
    ]
    assert collect_tuples(get_latest_versions(latest_df)) == collect_tuples(latest_df)


def test_new_version_log_columns_pass_through(spark, source_dir):
    new_batch = make_arrow_table("contact_versions", [version("b", "2025-01-01", 2)])
    write_sources(source_dir, contact_versions=[version("a", "2025-01-01", 1)])
    write_sources(
        source_dir,
        contact_versions=new_batch.append_column("car.colour", pa.array(["red"])),
    )
    cleaned_df = JOBS["clean_contacts"](spark, source_dir)
    assert collect_tuples(cleaned_df, "id", "`car.colour`") == [
        ("a", None),
        ("b", "red"),
    ]


def test_contacts_and_dates_are_sorted_newest_first(spark, awkward_dir):
    created_times = [
        row["createdat"]
        for row in collect_dicts(JOBS["clean_contacts"](spark, awkward_dir))
    ]
    assert created_times == sorted(created_times, reverse=True)
    *dates, last_date = [
        row["date"]
        for row in collect_dicts(JOBS["distinct_created_dates"](spark, awkward_dir))
    ]
    assert dates == sorted(dates, reverse=True) and last_date is None


def test_malformed_counts_are_reported_or_raise_in_strict_mode(
    spark, source_dir, warehouse_dir, caplog
):
    rows = [
        version("a", "2025-01-01", 1, num_notes="superseded"),
        version("a", "2025-01-02", 2, num_notes="1.5", hs_email_open=" 7 "),
    ]
    write_sources(source_dir, contact_versions=rows)
    leads_df = staged_leads(spark, source_dir, warehouse_dir)
    assert collect_tuples(leads_df, "num_notes", "num_emails_opened") == [(None, 7)]
    malformed_df = stored(spark, warehouse_dir, "malformed_lead_counts")
    assert collect_tuples(malformed_df) == [("a", "num_notes", "1.5", "integer")]
    assert "1 malformed counts became null" in caplog.text
    with pytest.raises(MalformedValueError, match="'a' has '1.5' in num_notes"):
        staged_leads(spark, source_dir, strict=True)


def test_failed_build_leaves_both_tables_unchanged(
    spark, source_dir, warehouse_dir, tmp_path
):
    def get_row_counts():
        return [stored(spark, warehouse_dir, name).count() for name in TABLES]

    first_row = version("a", "2025-01-01", 1, utm_campaign="x", crm_team_id="x")
    write_sources(source_dir, contact_versions=[first_row], owners=[{"id": "o"}])
    build_all_models(spark, source_dir, warehouse_dir, strict=True)
    assert sorted(
        path.name for path in tmp_path.glob("warehouse/tables/[a-z]*")
    ) == list(TABLES)

    second_row = version("b", "2025-01-01", 2, utm_campaign="y", crm_team_id="y")
    write_sources(
        source_dir,
        contact_versions=[second_row | {"hs_last_sales_activity_date": "soon"}],
    )
    with pytest.raises(MalformedValueError, match="no timestamp"):
        build_all_models(spark, source_dir, warehouse_dir, strict=True)
    assert get_row_counts() == [1, 1]

    for stop_at in ("team_performance", "tables"):
        with stop_before_commit(stop_at):
            build_all_models(spark, source_dir, warehouse_dir)
        assert get_row_counts() == [1, 1]

    # Add a corrupt source file that only the second of the two models reads.
    (tmp_path / "sources/owners.parquet/broken.parquet").write_text("no Parquet at all")
    with pytest.raises(Exception, match="broken.parquet"):
        build_all_models(spark, source_dir, warehouse_dir)
    assert get_row_counts() == [1, 1]

    build_all_models(spark, source_dir, warehouse_dir, select="marketing_performance")
    assert get_row_counts() == [2, 1]


def test_errors_identify_unknown_models_and_missing_sources(spark, source_dir):
    write_sources(source_dir, contact_versions=[])
    with pytest.raises(LookupError, match="'sales' is not a model"):
        build_all_models(spark, source_dir, select="sales")
    with pytest.raises(SourceError, match="'owners' is missing"):
        build_all_models(spark, source_dir)


def test_team_counts_match_distinct_counts_after_owner_join(
    spark, awkward_dir, warehouse_dir
):
    build_all_models(spark, awkward_dir, warehouse_dir)
    warehouse = Warehouse(spark, awkward_dir, warehouse_dir)
    register_views(warehouse)
    expected_df = spark.sql(
        """
        SELECT created_at, team_id, contact_owner_id, traffic,
            count(DISTINCT contact_id) AS total_leads,
            count(DISTINCT if(lead_status = 'Lost', contact_id, NULL)) AS leads_lost
        FROM staged_leads LEFT JOIN {owners} ON id = contact_owner_id
        WHERE team_id IS NOT NULL GROUP BY ALL
        """,
        owners=warehouse.read("owners"),
    )
    actual_df = spark.table("team_performance").select(expected_df.columns).distinct()
    assert collect_tuples(actual_df) == collect_tuples(expected_df)
    assert collect_tuples(spark.table("placeholder_owner")) == [
        ("dummy_owner_id", "dummy_owner_name", "dummy_team_name")
    ]


def test_team_performance_supports_calendar_days(spark):
    values = {"crm_team_id": "t", "hs_last_sales_activity_date": "2024-01-02"}
    row = version(
        "a", "2024-01-03T01:00:00", 1, createdat=at("2024-01-01T23:00:00"), **values
    )
    inputs = get_current_leads(frame(spark, "contact_versions", [row])), frame(
        spark, "owners", []
    )
    avg_columns = "avg_lead_conversion_time", "avg_lead_response_time"
    assert collect_tuples(team_performance(*inputs), *avg_columns) == [(1, 0)]
    assert collect_tuples(team_performance(*inputs, calendar=True), *avg_columns) == [
        (2, 1)
    ]


def test_click_conversion_export_matches_returned_rows(
    spark, awkward_dir, warehouse_dir
):
    conversions_df = JOBS["click_conversion_export"](spark, awkward_dir, warehouse_dir)
    files = read_csv_export(warehouse_dir, "click_conversions")
    assert {tuple(lines[0]) for lines in files} == {tuple(conversions_df.columns)}
    assert sorted(tuple(line[:3]) for lines in files for line in lines[1:]) == [
        (gclid, contact_id, f"{converted_at.astimezone(UTC):%FT%T.%fZ}")
        for gclid, contact_id, converted_at in collect_tuples(
            conversions_df, "gclid", "contact_id", "converted_at"
        )
    ]


def test_shared_key_clusters_leads_up_to_placeholder_threshold(spark, source_dir):
    emails = ["shared@x.example"] * 20 + ["none@x.example"] * 21
    rows = [
        version(f"{n:02}", "2025-01-01", n, email=email)
        for n, email in enumerate(emails)
    ]
    write_sources(source_dir, contact_versions=rows)
    clusters_df = JOBS["duplicate_lead_clusters"](spark, source_dir)
    sizes_df = clusters_df.groupBy("cluster_size").agg(count("*"), F.min("cluster_id"))
    assert collect_tuples(sizes_df) == [(1, 21, "20"), (20, 20, "00")]


def test_published_tables_can_be_queried_by_name(spark, source_dir, tmp_path):
    def publish(**options):
        warehouse_dir = str(tmp_path / "ware house [1]")
        job = JOBS["publish_named_tables"]
        return job(spark, source_dir, warehouse_dir, target_schema="reports", **options)

    def query_campaigns():
        new_session = spark.newSession()
        return collect_tuples(
            new_session.sql("SELECT utm_campaign FROM reports.marketing_performance")
        )

    write_sources(
        source_dir,
        contact_versions=[version("a", "2025-01-01", 1, utm_campaign="x")],
        owners=[],
    )
    column_stats_df = publish().where(
        "column_name IN ('num_leads', 'utm_source', 'team_name')"
    )
    assert collect_tuples(column_stats_df) == [
        ("marketing_performance", "num_leads", 4, "bigint", 1, 1, 1.0),
        ("marketing_performance", "utm_source", 1, "string", 1, 0, None),
        ("team_performance", "team_name", 13, "array<string>", 0, 0, None),
    ]

    updated_row = version("a", "2025-01-02", 2, utm_campaign="y", num_notes="some")
    write_sources(source_dir, contact_versions=[updated_row])
    with pytest.raises(MalformedValueError):
        publish(strict=True)
    with pytest.raises(LookupError, match="missing from the catalog schema elsewhere"):
        publish(source_schema="elsewhere")
    assert query_campaigns() == [("x",)]
    publish(source_schema="reports_sources")
    assert query_campaigns() == [("y",)]
