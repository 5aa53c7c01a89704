"""Streaming jobs. Rerunning a job on the same warehouse processes only new files.

Contact version streams read from the raw table, regardless of which load appends to it.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from leadmart.contacts.current import LATEST_VERSION_ORDER, filter_complete_versions
from leadmart.estimator.features import (
    STANDARD_NUMERICS,
    create_coefficient_df,
    filter_complete_cases,
    get_encoded_coefficients,
)
from leadmart.estimator.moments import merge_moments, compute_moments, collect_moments
from leadmart.estimator.scoring import estimate_by_set, load_published_models
from leadmart.estimator.solver import solve
from leadmart.ingest.columns import CORE_COLUMNS, RECORD_COLUMNS
from leadmart.ingest.pages import MODIFIED_PROPERTY
from leadmart.ingest.raw_table import (
    RAW_TABLE,
    resolve_property_columns,
    listed_properties,
    empty_load_result,
)
from leadmart.plans.models import table_summary
from leadmart.sources.tables import Batch
from leadmart.sources.warehouse import Warehouse
from leadmart.streaming import contacts
from leadmart.streaming.models import MARKETING, TEAMS, stream_models
from leadmart.streaming.pages import stream_pages
from leadmart.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from leadmart.teams.owners import with_known_owner
from leadmart.vehicles.lookup_table import standardize_vehicles


def stream_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream landed pages into the raw table and on to the marketing and team tables.

    Both tables are refreshed from the raw table after every batch of pages. Returns a summary of
    each by traffic channel.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    models = {"marketing_performance": MARKETING, "team_performance": TEAMS}
    refresh_trigger = replace(
        pace, every=None, files_per_batch=AVAILABLE_NOW.files_per_batch
    )
    refresh = partial(stream_models, warehouse, "live_leads", models, refresh_trigger)
    stream_pages(warehouse, pace, after_batch=refresh)
    summaries = (
        table_summary(name, df, by=["traffic"]) for name, df in refresh().items()
    )
    return reduce(DataFrame.union, summaries)


def stream_load_pages(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load contact pages into the raw table as they land, writing each record exactly once.

    Returns the raw table rows that were loaded from pages.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    stream_pages(warehouse, pace)
    df = empty_load_result(warehouse).rows
    columns = resolve_property_columns(
        listed_properties(warehouse.read("contact_properties")), df.schema
    )
    df = df.withColumns(dict.fromkeys(columns.values(), lit(None).cast("string")))
    if table := warehouse.stored(RAW_TABLE):
        df = df.unionByName(table.read(), allowMissingColumns=True)
    return df.where(isnotnull("page_id")).select(
        *RECORD_COLUMNS,
        MODIFIED_PROPERTY,
        *map(columns.value, ["email", "hs_lead_status"]),
        columns.filled(),
    )


def stream_current_contacts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest version of each contact, handling late and duplicate versions."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    name = "live_contacts"

    def write_batch(versions: DataFrame, txn: Warehouse, batch: Batch | None) -> None:
        txn.table(name).upsert(versions, LATEST_VERSION_ORDER, batch)

    versions = warehouse.continued_stream(RAW_TABLE, pace.reader(spark))
    table = run_stream(
        warehouse, name, filter_complete_versions(versions), write_batch, pace
    )
    columns = ["email", "hs_lead_status", "lifecyclestage", "utm_campaign"]
    return table.read().select(
        *CORE_COLUMNS, *columns, "crm_owner_id", "crm_team_id", "load_seq"
    )


def stream_marketing_performance(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the campaign table incrementally, moving leads between groups as versions arrive."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    name = "live_marketing_performance"
    return stream_models(warehouse, "live_campaign_leads", {name: MARKETING}, pace)[
        name
    ]


def stream_team_performance(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the team table incrementally, moving leads between groups as versions arrive."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    name = "live_team_performance"
    return stream_models(warehouse, "live_team_leads", {name: TEAMS}, pace)[name]


def stream_slice_volumes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count distinct modifications per seven-day slice as versions stream in, ignoring replays."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    name = "live_slice_volumes"

    def write_batch(volumes: DataFrame, txn: Warehouse, batch: Batch | None) -> None:
        txn.table(name).replace(volumes, batch)

    versions = warehouse.continued_stream(RAW_TABLE, pace.reader(spark))
    volumes = contacts.count_modifications_by_slice(versions)
    return run_stream(warehouse, name, volumes, write_batch, pace, "complete").read()


def stream_first_conversions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Record when and by whom each contact was first retained, correcting for late versions."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    name = "live_first_conversions"

    def write_batch(retentions: DataFrame, txn: Warehouse, batch: Batch | None) -> None:
        enriched = with_known_owner(retentions, txn.read("owners"), "crm_owner_id")
        txn.table(name).upsert(enriched, contacts.EARLIEST_RETENTION, batch)

    retentions = contacts.filter_retained_versions(
        warehouse.continued_stream(RAW_TABLE, pace.reader(spark))
    )
    return (
        run_stream(warehouse, name, retentions, write_batch, pace)
        .read()
        .drop("load_seq")
    )


def stream_score_cases(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    set_name: str = "plain",
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Standardize each new case's vehicle and score the case with a published coefficient set."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    name = "live_case_estimates"
    published_models = load_published_models(
        warehouse.read("coefficient_sets"), only=set_name
    )

    def write_batch(cases: DataFrame, txn: Warehouse, batch: Batch | None) -> None:
        standardized = standardize_vehicles(cases, txn.read("vehicle_lookup"))
        scored = estimate_by_set(standardized, published_models)
        estimates = scored.select("case_id", "matched", "make", "model", "estimate")
        txn.table(name).append(estimates, batch)

    cases = warehouse.sources.stream("open_cases", pace.reader(spark))
    return run_stream(warehouse, name, cases, write_batch, pace).read()


def stream_refit_estimator(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Refit the estimator's coefficients incrementally as settled cases stream in.

    Each batch's moments are merged into the stored moments, so earlier cases are never reread.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    name = "live_estimator"

    def write_batch(cases: DataFrame, txn: Warehouse, batch: Batch | None) -> None:
        moments_table = txn.table(f"{name}_moments")
        moments = compute_moments(cases, STANDARD_NUMERICS)
        if moments_table.exists:
            moments = merge_moments(moments_table.read(), moments, STANDARD_NUMERICS)
        model = solve(
            collect_moments(moments_table.replace(moments)), STANDARD_NUMERICS
        )
        coefficients = create_coefficient_df(spark, get_encoded_coefficients(model))
        txn.table(name).replace(coefficients.coalesce(1), batch)

    schema = warehouse.sources.stored_schema("settlements")
    settlements = warehouse.sources.stream("settlements", pace.reader(spark), schema)
    table = run_stream(
        warehouse, name, filter_complete_cases(settlements), write_batch, pace
    )
    return table.read().drop("feature_no")
