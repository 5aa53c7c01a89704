"""Jobs that return one row per lead or per malformed lead value."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadmart.contacts.current import get_latest_versions
from leadmart.ingest.raw_table import RAW_TABLE
from leadmart.leads import checks, duplicates, scoring, staging
from leadmart.operators.lineage import scratch_table
from leadmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def staged_leads(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the latest contact versions as typed leads with counts, age and traffic channel.

    Malformed counts are written to the malformed_lead_counts table. They fail the run in strict
    mode and become null otherwise.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    latest_versions = get_latest_versions(warehouse.read(RAW_TABLE))
    contacts = scratch_table(latest_versions.select(*staging.STAGING_INPUTS))
    errors = warehouse.table("malformed_lead_counts").replace(
        checks.malformed_values(contacts, staging.COUNT_COLUMNS)
    )
    if strict:
        checks.require_no_malformed_values(errors)
    elif count := errors.count():
        log.warning(
            "%d malformed counts became null; see the table malformed_lead_counts",
            count,
        )
    return staging.stage_leads(contacts, as_of)


def malformed_lead_values(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the counts and timestamps that would fail a strict build of the lead models."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    errors = checks.malformed_values(get_latest_versions(warehouse.read(RAW_TABLE)))
    return warehouse.table("lead_value_quarantine").replace(errors)


def lead_durations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute elapsed and calendar days from lead creation to last update and sales activity."""
    raw = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    return staging.lead_durations(staging.get_current_leads(raw))


def duplicate_lead_clusters(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster duplicate leads by shared email or phone number."""
    raw = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    return duplicates.cluster_duplicates(get_latest_versions(raw))


def lead_conversion_scores(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    feature_slots: int = scoring.NUM_HASH_FEATURES,
) -> DataFrame:
    """Train on closed leads and predict each lead's probability of being retained."""
    raw = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    return scoring.score_conversions(get_latest_versions(raw), feature_slots)
