"""Jobs that load landed pages or report on them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadmart.functions.times import timestamp_literal, utc_now
from leadmart.ingest import properties, pulls, slices
from leadmart.ingest.columns import RECORD_COLUMNS, truncate_column_names
from leadmart.ingest.evolution import build_column_report
from leadmart.ingest.incremental import load_since_watermark, preview_load
from leadmart.ingest.inferred_table import load_inferred
from leadmart.ingest.pages import MODIFIED_PROPERTY
from leadmart.ingest.quarantine import (
    QUARANTINE_TABLE,
    quarantine_rejected,
    validate_pages,
)
from leadmart.ingest.raw_table import RAW_TABLE, load_all_pages
from leadmart.ingest.resuming import resume_pulls
from leadmart.ingest.slices import SlicePlan
from leadmart.ingest.state import CURSOR_LOAD, PullState
from leadmart.sources.warehouse import Warehouse


def load_contacts_inferred(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load records at or after the stored watermark, inferring the schema from a sample record."""
    result, watermark = load_inferred(Warehouse(spark, source_dir, warehouse_dir))
    return result.rows.select(
        *RECORD_COLUMNS,
        result.columns.filled(),
        timestamp_literal(watermark).alias("new_mark"),
    )


def load_contacts_full(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append every valid landed record to the raw table, adding any missing columns.

    Records that are already stored are appended again, which backfills properties newly added to
    the catalogue. An empty catalogue is treated as a failed fetch, and nothing is loaded.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    result = load_all_pages(warehouse, warehouse.read("contact_properties"))
    return result.rows.select(
        *RECORD_COLUMNS,
        *map(result.columns.value, ["email", "hs_lead_status", "vehicle_mileage"]),
        result.columns.filled(),
        result.columns.filled_chars(),
    )


def load_contacts_incremental(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    until: datetime | None = None,
) -> DataFrame:
    """Append records modified between the stored watermark and now, then advance the watermark."""
    result, watermark = load_since_watermark(
        Warehouse(spark, source_dir, warehouse_dir), until
    )
    return result.rows.select(
        *RECORD_COLUMNS,
        MODIFIED_PROPERTY,
        "slice_no",
        result.columns.value("hs_lead_status"),
        timestamp_literal(watermark).alias("new_mark"),
    )


def preview_incremental_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    until: datetime | None = None,
) -> DataFrame:
    """Dry-run the next incremental load, reporting what it would load, reject and skip."""
    return preview_load(Warehouse(spark, source_dir, warehouse_dir), until)


def load_pulls(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resume every pull from its saved cursor, skipping pages that are already loaded."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return resume_pulls(warehouse, warehouse.read("contact_pages"))


def evolve_raw_schema(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add new catalogue properties to the raw table, load the pages, and report on every column."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    existing_rows = warehouse.continued_table(RAW_TABLE).read()
    catalogue = warehouse.read("contact_properties")
    return build_column_report(
        existing_rows, load_all_pages(warehouse, catalogue, always_modified_time=True)
    )


def quarantined_records(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine unreadable pages and invalid records, and return all quarantined rows."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    table = warehouse.table(QUARANTINE_TABLE)
    quarantine_rejected(table, validate_pages(warehouse.read("contact_pages")))
    return table.read().drop("raw")


def page_cursors(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each page's next cursor and its pull's running watermark."""
    return pulls.page_cursors(
        Warehouse(spark, source_dir, warehouse_dir).read("contact_pages")
    )


def pull_load_counts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count each pull's pages and its received, accepted, rejected and duplicate records."""
    return pulls.summarize_pulls(
        Warehouse(spark, source_dir, warehouse_dir).read("contact_pages")
    )


def follow_cursor_chains(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify each pull as complete, broken or looping, and find the cursor to resume from."""
    return pulls.trace_cursor_chains(
        Warehouse(spark, source_dir, warehouse_dir).read("contact_pages")
    )


def missed_versions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find landed versions older than the cursor load's watermark but not in the raw table."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    watermark = PullState(warehouse, CURSOR_LOAD).mark
    return pulls.missed_versions(
        warehouse.read("contact_pages"), warehouse.read(RAW_TABLE), watermark
    )


def landed_property_values(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten the properties of all landed records into one row per value."""
    read_table = Warehouse(spark, source_dir, warehouse_dir).read
    return properties.get_property_values(
        read_table("contact_pages"), read_table("contact_properties")
    )


def property_usage(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare the catalogue with the properties present in the landed records."""
    read_table = Warehouse(spark, source_dir, warehouse_dir).read
    return properties.property_usage(
        read_table("contact_pages"), read_table("contact_properties")
    )


def column_name_caps(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign every property a unique column name for length limits of 63 and 300 characters."""
    read_table = Warehouse(spark, source_dir, warehouse_dir).read
    names = properties.get_property_names(
        read_table("contact_pages"), read_table("contact_properties")
    )
    return truncate_column_names(names)


def infer_page_schemas(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Infer each page's column types from its first record and count type mismatches."""
    pages = Warehouse(spark, source_dir, warehouse_dir).read("contact_pages")
    return properties.profile_page_schemas(pages)


def infer_property_types(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Infer one column type per property from all landed records."""
    pages = Warehouse(spark, source_dir, warehouse_dir).read("contact_pages")
    return properties.profile_property_types(pages)


def approx_property_cardinality(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct values of every landed property."""
    pages = Warehouse(spark, source_dir, warehouse_dir).read("contact_pages")
    return properties.estimate_property_cardinality(pages)


def normalize_timestamps(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Convert landed ISO and epoch strings to timestamps and a canonical string format."""
    pages = Warehouse(spark, source_dir, warehouse_dir).read("contact_pages")
    return properties.normalize_record_timestamps(pages)


def slice_volumes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    until: datetime | None = None,
) -> DataFrame:
    """Plan the seven-day slices of a full extraction and flag those above the search limit."""
    versions = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    return slices.slice_volumes(versions, SlicePlan(end=until or _utc_now_seconds()))


def split_crowded_slices(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    until: datetime | None = None,
) -> DataFrame:
    """Bisect oversized slices until each fits the search limit, and until each fits one page."""
    versions = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    return slices.split_crowded_slices(
        versions, SlicePlan(end=until or _utc_now_seconds())
    )


def _utc_now_seconds() -> datetime:
    return utc_now().replace(microsecond=0)
