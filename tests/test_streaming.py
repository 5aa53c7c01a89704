"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from leadmart.estimator.features import filter_complete_cases, get_encoded_coefficients
from leadmart.estimator.fitting import fit
from leadmart.operators.sizing import create_local_df
from leadmart.plans.jobs import daily_refresh
from leadmart.sources.declared import Sources
from leadmart.sources.schemas import SCHEMAS
from leadmart.sources.warehouse import Warehouse
from leadmart.streaming import jobs, pages
from leadmart.streaming.models import get_matching_rows
from leadmart.streaming.runner import TriggerConfig
from tests.support import (
    EXPECTED_SQL,
    JOBS,
    assert_matches_sql,
    catalogue,
    get_executed_plan,
    write_sources,
    page,
    record,
    run_sql,
    settings,
    read_source_table,
    stop_before_commit,
    stored,
    collect_tuples,
    version,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Job name -> (streaming source, table whose commit is interrupted to simulate a crash).
STREAMS = {
    "stream_warehouse": ("contact_pages", "team_performance"),
    "stream_load_pages": ("contact_pages", "contact_versions"),
    "stream_current_contacts": ("contact_versions", "live_contacts"),
    "stream_marketing_performance": ("contact_versions", "live_campaign_leads"),
    "stream_team_performance": ("contact_versions", "tables"),
    "stream_slice_volumes": ("contact_versions", "live_slice_volumes"),
    "stream_first_conversions": ("contact_versions", "live_first_conversions"),
    "stream_score_cases": ("open_cases", "live_case_estimates"),
    "stream_refit_estimator": ("settlements", "live_estimator"),
}


@pytest.fixture
def run_with_stops(spark, awkward_dir, source_dir, warehouse_dir):
    """Run a job on three batches of randomly ordered rows, interrupting and replaying the second."""

    def run(job_name):
        stream_source, failing_table = STREAMS[job_name]
        static_sources = {
            name: read_source_table(awkward_dir, name)
            for name in SCHEMAS
            if name != stream_source
        }
        write_sources(source_dir, **static_sources)
        rows = read_source_table(awkward_dir, stream_source)
        row_order = random.Random(0).sample(range(len(rows)), len(rows))

        def process_available():
            return JOBS[job_name](
                spark, source_dir, warehouse_dir, pace=ONE_FILE_PER_BATCH
            )

        write_sources(source_dir, **{stream_source: rows.take(row_order[:20])})
        process_available()
        write_sources(source_dir, **{stream_source: rows.take(row_order[20::2])})
        with stop_before_commit(failing_table):
            process_available()
        process_available()

        # Simulate a crash after the table writes but before Spark's checkpoint commit.
        for commits_dir in Path(warehouse_dir).glob("checkpoints/*/commits"):
            for commit_file in list(
                commits_dir.glob(f"*{max(commits_dir.iterdir()).name}*")
            ):
                commit_file.unlink()
        write_sources(source_dir, **{stream_source: rows.take(row_order[21::2])})
        return process_available()

    return run


@pytest.mark.parametrize("name", [name for name in STREAMS if name in EXPECTED_SQL])
def test_restarts_and_replays_are_idempotent(
    spark, run_with_stops, awkward_dir, warehouse_dir, name
):
    assert_matches_sql(run_with_stops(name).toArrow(), awkward_dir, EXPECTED_SQL[name])
    if name == "stream_load_pages":
        expected_rejects = run_sql(awkward_dir, EXPECTED_SQL["quarantined_records"])
        assert stored(spark, warehouse_dir, "contact_quarantine").count() == len(
            expected_rejects
        )
    if name == "stream_slice_volumes":
        assert any(Path(warehouse_dir).glob("checkpoints/*/state/*/*/*.changelog"))


def test_streaming_fit_matches_batch_fit(spark, run_with_stops, awkward_dir):
    stream_coefficients = dict(collect_tuples(run_with_stops("stream_refit_estimator")))
    batch_model = fit(
        filter_complete_cases(Sources(spark, awkward_dir).read("settlements"))
    )
    assert stream_coefficients == pytest.approx(
        dict(get_encoded_coefficients(batch_model)), abs=1e-4
    )


def test_group_is_removed_when_no_leads_remain(spark, source_dir, warehouse_dir):
    def process_version(updated_at, load_seq, **values):
        write_sources(
            source_dir, contact_versions=[version("a", updated_at, load_seq, **values)]
        )
        performance_df = jobs.stream_marketing_performance(
            spark, source_dir, warehouse_dir
        )
        return collect_tuples(
            performance_df, "utm_campaign", "num_leads", "email_click_through_rate"
        )

    email_metrics = {"hs_email_open": "4", "hs_email_click": "1"}
    assert process_version("2025-01-02", 1, utm_campaign="one", **email_metrics) == [
        ("one", 1, 0.25)
    ]
    assert process_version("2025-01-01", 2, utm_campaign="late") == [("one", 1, 0.25)]
    assert process_version("2025-01-03", 3, utm_campaign="two") == [("two", 1, None)]
    assert process_version("2025-01-04", 4, utm_campaign=None) == []


def test_stream_starts_with_empty_source_directory(spark, source_dir, warehouse_dir):
    Path(source_dir, "contact_versions.parquet").mkdir()
    assert jobs.stream_current_contacts(spark, source_dir, warehouse_dir).count() == 0
    for load_seq, updated_at in enumerate(["2025-01-02", "2025-01-01"]):
        write_sources(
            source_dir,
            contact_versions=[version("a", updated_at, load_seq, message=updated_at)],
        )
    jobs.stream_current_contacts(
        spark, source_dir, warehouse_dir, pace=ONE_FILE_PER_BATCH
    )
    assert collect_tuples(stored(spark, warehouse_dir, "live_contacts"), "message") == [
        ("2025-01-02",)
    ]


def test_running_stream_ingests_new_pages_and_properties(
    spark, source_dir, warehouse_dir
):
    def write_page_and_property(page_id, property_name):
        write_sources(source_dir, contact_properties=catalogue(property_name))
        write_sources(
            source_dir,
            contact_pages=[page(page_id, record("a", colour="red", doors="4"))],
        )

    write_page_and_property(1, "colour")
    with ThreadPoolExecutor(1) as pool:
        job_args = spark, source_dir, warehouse_dir
        future = pool.submit(
            jobs.stream_load_pages, *job_args, pace=TriggerConfig(every="1 second")
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            write_page_and_property(2, "doors")
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_tuples(future.result(), "page_id", "filled") == [(1, 1), (2, 2)]


def test_all_loads_models_and_streams_share_one_raw_table(
    spark, source_dir, warehouse_dir
):
    def collect_campaigns(job):
        return [
            name
            for (name,) in collect_tuples(
                job(spark, source_dir, warehouse_dir), "utm_campaign"
            )
        ]

    write_sources(
        source_dir,
        contact_versions=[version("a", "2025-01-01", 1, utm_campaign="given")],
        contact_pages=[page(1, record("b", utm_campaign="streamed"))],
        contact_properties=catalogue("utm_campaign"),
        owners=[],
    )
    jobs.stream_load_pages(spark, source_dir, warehouse_dir)
    assert collect_campaigns(JOBS["marketing_performance"]) == ["given", "streamed"]
    assert collect_campaigns(jobs.stream_marketing_performance) == ["given", "streamed"]

    write_sources(
        source_dir, contact_pages=[page(2, record("c", utm_campaign="daily"))]
    )
    assert collect_campaigns(daily_refresh) == ["daily", "given", "streamed"]
    assert collect_campaigns(jobs.stream_current_contacts) == [
        "daily",
        "given",
        "streamed",
    ]


def test_ties_resolve_to_latest_page_regardless_of_arrival_order(
    spark, source_dir, warehouse_dir
):
    write_sources(source_dir, contact_properties=catalogue("message"))
    for page_id in (2, 3, 1):
        write_sources(
            source_dir,
            contact_pages=[page(page_id, record("a", message=f"page {page_id}"))],
        )
    jobs.stream_load_pages(
        spark, source_dir, warehouse_dir, pace=TriggerConfig(1, merge_every=1)
    )
    assert collect_tuples(
        JOBS["clean_contacts"](spark, source_dir, warehouse_dir), "message"
    ) == [("page 3",)]
    raw_table = Warehouse(spark, source_dir, warehouse_dir).table("contact_versions")
    assert len(raw_table.commit.parts) == 1 and raw_table.read().count() == 3


def test_page_loading_is_deferred_while_catalogue_is_empty(
    spark, source_dir, warehouse_dir, monkeypatch
):
    job_args = spark, source_dir, warehouse_dir
    landed_page = page(1, record("a", email="a@x.example"))
    write_sources(source_dir, contact_pages=[landed_page], contact_properties=[])
    assert jobs.stream_load_pages(*job_args).count() == 0

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="catalogue is empty"
    ):
        catalogues = iter([["email"], []])
        patch.setattr(pages, "listed_properties", lambda _: next(catalogues))
        jobs.stream_load_pages(*job_args)

    write_sources(source_dir, contact_properties=catalogue("email"))
    assert collect_tuples(jobs.stream_load_pages(*job_args), "email") == [
        ("a@x.example",)
    ]


def test_stored_leads_are_never_shuffled(spark, source_dir, warehouse_dir):
    for day in (1, 2):
        write_sources(
            source_dir,
            contact_versions=[version(c, f"2025-01-0{day}", day) for c in "ab"],
        )
    jobs.stream_marketing_performance(
        spark, source_dir, warehouse_dir, pace=ONE_FILE_PER_BATCH
    )
    leads_table = Warehouse(spark, source_dir, warehouse_dir).table(
        "live_campaign_leads"
    )
    assert len(leads_table.commit.parts) == 2

    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
    }
    with settings(spark, conf_overrides):
        assert "Exchange" not in get_executed_plan(leads_table.read())
        batch_df = create_local_df(spark, [("a",)], "contact_id string")
        plan = get_executed_plan(get_matching_rows(leads_table, batch_df))
    stored_side, _, batch_side = plan.partition("FileScan")
    assert "Exchange" not in stored_side and "Exchange" in batch_side
