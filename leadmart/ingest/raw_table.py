"""Append landed records to the raw contact table, with one string column per catalogue property."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.types import StructType

from leadmart.functions.text import quoted
from leadmart.functions.times import epoch_or_iso_time, from_micros
from leadmart.ingest.columns import (
    CORE_COLUMNS,
    LONG_NAME_MAX_LENGTH,
    MAX_COLUMNS,
    POSITION_COLUMNS,
    LOAD_METADATA_COLUMNS,
    PropertyColumns,
    assign_columns,
    build_property_metadata,
    get_text_columns,
)
from leadmart.ingest.pages import MODIFIED_PROPERTY
from leadmart.ingest.quarantine import (
    QUARANTINE_TABLE,
    quarantine_rejected,
    validate_pages,
)
from leadmart.ingest.stamps import (
    LAST_LOAD_SEQ_KEY,
    with_load_metadata,
    demote_superseded_rows,
)
from leadmart.operators.lineage import scratch_table
from leadmart.operators.sizing import collect_at_most, create_local_df
from leadmart.sources.tables import Batch
from leadmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_TABLE = "contact_versions"

# Internal columns used during a load. These names are reserved, so no property column can use them.
_WORKING_COLUMNS = (
    "pending_from _fault _route _stretch _first_stamp _first_page _per_page _version _last_place"
).split()


@dataclass(frozen=True)
class LoadResult:
    """The `rows` appended by a load, as stored, and its property-to-column mapping.

    `latest` is the maximum value of the load's watermark column among those rows.
    """

    rows: DataFrame
    columns: PropertyColumns
    inserted: int = 0
    latest: datetime | None = None

    @classmethod
    def of(
        cls, appended_rows: DataFrame, columns: PropertyColumns, watermark_column: str
    ) -> Self:
        """Summarize appended rows by scanning only the watermark column, and log the row count."""
        inserted, latest_micros = appended_rows.agg(
            count("*"), unix_micros(F.max(watermark_column))
        ).first()
        log.info("Inserted %d records", inserted)
        return cls(appended_rows, columns, inserted, from_micros(latest_micros))


def listed_properties(catalogue: DataFrame) -> list[str]:
    """Collect the catalogue's property names. Each becomes a column, so `MAX_COLUMNS` applies."""
    rows = collect_at_most(
        catalogue.select("property_name").dropna(), MAX_COLUMNS, "properties"
    )
    if not rows:
        log.warning("The property catalogue is empty; fetching it may have failed")
    return sorted({row.property_name for row in rows})


def resolve_property_columns(
    names: Iterable[str], table_schema: StructType
) -> PropertyColumns:
    """Map each property to its existing string column, or assign it a new one."""
    existing_columns = get_text_columns(table_schema)
    reserved_names = [
        *table_schema.names,
        *LOAD_METADATA_COLUMNS,
        *_WORKING_COLUMNS,
        MODIFIED_PROPERTY,
    ]
    columns = existing_columns | assign_columns(
        set(names) - set(existing_columns), LONG_NAME_MAX_LENGTH, reserved_names
    )
    return PropertyColumns({name: columns[name] for name in names})


def validate_for_raw_table(
    pages: DataFrame, columns: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Validate pages and flatten them to a column per property, always including the modified time.

    `_fault` holds the rejection details. All other columns are flat and have their final types, so
    once the rows are stored, filters on the modified time are pushed down without reparsing.
    """
    modified_text = col("properties")[columns.get(MODIFIED_PROPERTY, MODIFIED_PROPERTY)]

    def flatten_property(name: str, column: str) -> Column | str:
        field = f"properties.{quoted(column)}"
        if name == column:
            return field
        return col(field).alias(column, metadata=build_property_metadata(name))

    return validate_pages(
        pages, {MODIFIED_PROPERTY: MODIFIED_PROPERTY, **columns}, keep=keep
    ).select(
        *CORE_COLUMNS,
        epoch_or_iso_time(modified_text).alias(MODIFIED_PROPERTY),
        *(flatten_property(name, column) for name, column in columns.items()),
        *POSITION_COLUMNS,
        *keep,
        struct("reason", "bad_value", "raw").alias("_fault"),
    )


def raw_rows(validated: DataFrame) -> DataFrame:
    """Return the valid records from the output of `validate_for_raw_table`."""
    return validated.where(isnotnull("record_no") & isnull("_fault.reason")).drop(
        "_fault"
    )


def load_all_pages(
    warehouse: Warehouse, catalogue: DataFrame, always_modified_time: bool = False
) -> LoadResult:
    """Append every valid landed record, including those stored by an earlier load.

    This backfills properties newly added to the catalogue. The modified time is kept if it is in
    the catalogue or `always_modified_time` is set. Loaded and quarantined rows are committed
    atomically, so an interrupted run leaves no partial output. Nothing is written if the catalogue
    is empty.
    """
    property_names = listed_properties(catalogue)
    if not property_names:
        return empty_load_result(warehouse)
    with warehouse.atomic() as txn:
        records, columns = parse_records(txn, txn.read("contact_pages"), property_names)
        if not always_modified_time and MODIFIED_PROPERTY not in property_names:
            records = records.withColumn(MODIFIED_PROPERTY, lit(None).cast("timestamp"))
        return append_records(txn, records, columns)


def parse_records(
    txn: Warehouse,
    pages: DataFrame,
    property_names: Sequence[str],
    keep: Sequence[str] = (),
) -> tuple[DataFrame, PropertyColumns]:
    """Quarantine invalid input and return the valid raw-table rows with their column mapping.

    Pages are parsed once and staged as Parquet, so each downstream step reads only what it needs.
    """
    columns = resolve_property_columns(
        property_names, txn.continued_table(RAW_TABLE).schema
    )
    validated = scratch_table(validate_for_raw_table(pages, columns, keep))
    quarantine_rejected(
        txn.table(QUARANTINE_TABLE),
        validated.select(*POSITION_COLUMNS, "id", "_fault.*"),
    )
    return raw_rows(validated), columns


def append_records(
    txn: Warehouse,
    records: DataFrame,
    columns: PropertyColumns,
    batch: Batch | None = None,
) -> LoadResult:
    """Append records to the raw table with load metadata, adding any missing columns."""
    table = txn.continued_table(RAW_TABLE)
    new_columns = sorted(set(columns.values()) - set(table.schema.names))
    log.info("Added %d columns: %s", len(new_columns), ", ".join(new_columns) or "none")
    rows, last_load_seq = with_load_metadata(records, table)
    if batch:
        rows = demote_superseded_rows(rows, table)
    return LoadResult.of(
        table.append(rows, batch, {LAST_LOAD_SEQ_KEY: last_load_seq}),
        columns,
        MODIFIED_PROPERTY,
    )


def empty_load_result(warehouse: Warehouse) -> LoadResult:
    """Return the result for a load that wrote no rows."""
    rows = create_local_df(warehouse.spark, [], warehouse.continued_schema(RAW_TABLE))
    position_types = {"page_id": "bigint", "record_no": "int", "slice_no": "int"}
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in position_types.items()
    }
    return LoadResult(rows.withColumns(null_columns), PropertyColumns())
