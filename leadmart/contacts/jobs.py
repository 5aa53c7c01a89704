"""Jobs over the raw log of contact versions."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from leadmart.contacts import current, health, history
from leadmart.functions.times import utc_now
from leadmart.ingest.columns import CORE_COLUMNS
from leadmart.ingest.progress import mark_pages_processed, get_unprocessed_pages
from leadmart.ingest.raw_table import RAW_TABLE
from leadmart.sources.warehouse import Warehouse


def clean_contacts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the raw log to each contact's latest version, newest contacts first."""
    raw = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE, all_columns=True)
    # Bulk-imported contacts share a creation time; also sorting by id avoids partition skew.
    return current.get_latest_versions(raw).orderBy(desc("createdat"), "id")


def upsert_current_contacts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert landed records into the current contacts table, ignoring stale versions.

    The first run backfills the table from the raw log. Each page is merged once.
    """
    with Warehouse(spark, source_dir, warehouse_dir).atomic() as txn:
        table = txn.table("current_contacts")
        progress = txn.table("merged_pages")
        if not table.exists:
            raw = txn.read(RAW_TABLE, all_columns=True)
            table.upsert(
                current.filter_complete_versions(raw), current.LATEST_VERSION_ORDER
            )
        pages = get_unprocessed_pages(txn.read("contact_pages"), progress)
        merged = current.merge_landed_records(table, pages)
        mark_pages_processed(progress, pages)
    output_columns = [
        "email",
        "hs_lead_status",
        "lifecyclestage",
        "utm_campaign",
        "crm_owner_id",
    ]
    return merged.select(*CORE_COLUMNS, *output_columns, "merge_action")


def compact_raw_contacts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite the raw table without the duplicates from reloads, and list the remaining rows."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    table = warehouse.continued_table(RAW_TABLE)
    last_attached = table.last_attached()
    compacted = table.replace(
        health.without_copies(table.read()),
        hidden=[health.COPY_COUNT, health.FIRST_LOADED],
        absorbed_until=last_attached,
    )
    return compacted.select(
        "load_seq",
        "id",
        "updatedat",
        col(health.COPY_COUNT).alias("copies"),
        col(health.FIRST_LOADED).alias("first_loaded_at"),
    )


def distinct_traffic_sources(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the distinct unnormalized traffic sources in the raw log."""
    return health.get_distinct_traffic_sources(
        Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    )


def distinct_created_dates(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the distinct contact creation dates, newest first."""
    return health.get_distinct_created_dates(
        Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    )


def late_arrivals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count replayed and out-of-order versions per load date, and report the maximum delay."""
    return health.late_arrivals(
        Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    )


def source_checks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the raw log and owners against the models' assumptions, and count violations."""
    read = Warehouse(spark, source_dir, warehouse_dir).read
    return health.source_checks(read(RAW_TABLE), read("owners"))


def approx_busiest_contacts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the most frequent contacts in the raw log, such as an integration's placeholders."""
    return health.find_frequent_contacts(
        Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    )


def contacts_as_of(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    instants: Sequence[datetime] | None = None,
) -> DataFrame:
    """Build point-in-time contact snapshots, by default at the start of the last three years."""
    instants = instants or [
        datetime(utc_now().year - years_ago, 1, 1, tzinfo=UTC) for years_ago in range(3)
    ]
    raw = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    return history.contacts_as_of(raw, instants)


def lead_status_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 history table of each lead's status, stage and owner."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    periods = history.build_status_periods(warehouse.read(RAW_TABLE))
    return warehouse.table("lead_status_history").replace(periods)


def contact_change_log(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the audit trail of contact changes, with old values, new values and timestamps."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    changes = history.get_property_changes(warehouse.read(RAW_TABLE, all_columns=True))
    return warehouse.table("contact_changes").replace(changes)


def status_transitions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count lead status transitions and report the mean time spent in the previous status."""
    raw = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    return history.summarize_transitions(raw, "hs_lead_status", "status")


def owner_handovers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count lead reassignments between owners, since the team table credits only the last one."""
    raw = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    return history.summarize_transitions(raw, "crm_owner_id", "owner")


def case_lead_at_opening(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich each open case with its contact's owner, campaign and status as of case opening."""
    read = Warehouse(spark, source_dir, warehouse_dir).read
    return history.join_lead_at_case_opening(read("open_cases"), read(RAW_TABLE))
