"""Daily incremental load of the records modified since the previous run."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from leadmart.functions.times import epoch_or_iso_time, timestamp_literal, utc_now
from leadmart.ingest import raw_table
from leadmart.ingest.pages import (
    MODIFIED_PROPERTY,
    parse_landed_records,
    build_properties_schema,
)
from leadmart.ingest.progress import mark_pages_processed, get_unprocessed_pages
from leadmart.ingest.raw_table import RAW_TABLE, LoadResult
from leadmart.ingest.slices import EXTRACTION_START, SlicePlan
from leadmart.ingest.state import SLICED_LOAD, PullState
from leadmart.sources.warehouse import Warehouse

PROCESSED_PAGES_TABLE = "settled_pages"


def load_since_watermark(
    warehouse: Warehouse, until: datetime | None = None
) -> tuple[LoadResult, datetime | None]:
    """Append records modified from the watermark to `until`; return the result and new watermark.

    Loaded rows, rejected records, the watermark and processed pages are committed atomically, so
    an interrupted run is safe to retry. The watermark never decreases, so a page with no records
    after the last slice is fully processed and is not parsed again by later loads.

    If the catalogue is empty, nothing is written and the pages remain pending for the next run.
    """
    properties = raw_table.listed_properties(warehouse.read("contact_properties"))
    with warehouse.atomic() as txn:
        state = PullState(txn, SLICED_LOAD)
        if not properties:
            return raw_table.empty_load_result(txn), state.mark
        pages_df, slices = _plan_pending_load(txn, state, until)
        records_df, columns = raw_table.parse_records(
            txn, pages_df, properties, keep=["pending_from"]
        )
        eligible_df = records_df.where(_classify_record(slices) == "due").drop(
            "pending_from"
        )
        eligible_df = eligible_df.withColumn(
            "slice_no", slices.number_of(MODIFIED_PROPERTY)
        )
        load_result = raw_table.append_records(txn, eligible_df, columns)
        if load_result.latest:
            state.advance(load_result.latest)
        deferred_df = records_df.where(
            col(MODIFIED_PROPERTY) >= timestamp_literal(slices.end)
        ).select(
            "page_id",
            greatest("pending_from", timestamp_literal(slices.end)).alias(
                "pending_from"
            ),
        )
        mark_pages_processed(
            txn.table(PROCESSED_PAGES_TABLE), pages_df, but=deferred_df.distinct()
        )
    return load_result, state.mark


def preview_load(warehouse: Warehouse, until: datetime | None = None) -> DataFrame:
    """Dry-run the next load, counting the records in unprocessed pages by load status.

    The load appends "due" records, quarantines "rejected" records and silently skips the rest.
    `versions` counts distinct (id, updatedat) pairs, and `unstored_versions` counts those
    missing from the raw table.
    """
    pages_df, slices = _plan_pending_load(
        warehouse, PullState(warehouse, SLICED_LOAD), until
    )
    is_new_page = isnull("pending_from")
    status = when(col("is_valid"), _classify_record(slices)).when(
        is_new_page, "rejected"
    )
    if not raw_table.listed_properties(warehouse.read("contact_properties")):
        status = when(status.isNotNull(), "no_catalogue")
    # A struct join key makes the comparison of updatedat null-safe.
    version_key = struct("id", "updatedat").alias("version")
    raw_df = warehouse.read(RAW_TABLE)
    stored_df = (
        raw_df.select("id", "updatedat")
        .distinct()
        .select(version_key, lit(True).alias("stored"))
    )
    return (
        parse_landed_records(pages_df, build_properties_schema([MODIFIED_PROPERTY]))
        .withColumn(
            MODIFIED_PROPERTY, epoch_or_iso_time(col("properties")[MODIFIED_PROPERTY])
        )
        .groupBy(status.alias("fate"), version_key)
        .count()
        .join(stored_df, "version", "left")
        .groupBy("fate")
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("versions"),
            count_if(isnull("stored")).alias("unstored_versions"),
        )
        .where(isnotnull("fate"))
    )


def _plan_pending_load(
    warehouse: Warehouse, state: PullState, until: datetime | None
) -> tuple[DataFrame, SlicePlan]:
    pages_df = get_unprocessed_pages(
        warehouse.read("contact_pages"), warehouse.table(PROCESSED_PAGES_TABLE)
    )
    return pages_df, SlicePlan(state.mark or EXTRACTION_START, until or utc_now())


def _classify_record(slices: SlicePlan) -> Column:
    """Return the load status of a valid record, or null if an earlier load processed it."""
    modified_at = col(MODIFIED_PROPERTY)
    pending_from = col("pending_from")
    status = (
        when(modified_at.isNull(), "no_modified_time")
        .when(slices.covers(modified_at), "due")
        .when(modified_at < timestamp_literal(slices.start), "behind_mark")
        .otherwise("after_end")
    )
    return when(pending_from.isNull() | (modified_at >= pending_from), status)
