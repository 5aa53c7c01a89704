"""Cursor-based load into a table whose schema is inferred from a single sample record."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode_outer, lit, size, when
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from leadmart.functions.numbers import decimal_number, whole_number
from leadmart.functions.text import is_filled
from leadmart.functions.times import timestamp_literal
from leadmart.ingest.columns import (
    CORE_COLUMNS,
    MAX_COLUMNS,
    POSITION_COLUMNS,
    RECORD_COLUMNS,
    SHORT_NAME_MAX_LENGTH,
    PropertyColumns,
    assign_columns,
    build_property_metadata,
    get_property_name,
)
from leadmart.ingest.pages import (
    ALL_PROPERTIES,
    fault,
    parse_pages,
    value_json_type,
    value_text,
)
from leadmart.ingest.progress import mark_pages_processed, get_unprocessed_pages
from leadmart.ingest.quarantine import accepted, quarantine_rejected, validate_pages
from leadmart.ingest.raw_table import LoadResult
from leadmart.ingest.state import CURSOR_LOAD, PullState
from leadmart.operators.lineage import scratch_table
from leadmart.operators.sizing import collect_at_most
from leadmart.sources.warehouse import Warehouse

INFERRED_TABLE = "inferred_contacts"
INFERRED_QUARANTINE_TABLE = "inferred_contact_quarantine"
INFERRED_PAGES_TABLE = "inferred_contact_pages"

_NUMERIC_KINDS = {"integer": LongType(), "boolean": LongType(), "float": DoubleType()}
_SEARCH_GROWTH_FACTOR = 16


def load_inferred(warehouse: Warehouse) -> tuple[LoadResult, datetime | None]:
    """Append new records at or after the watermark, if set; return the result and new watermark.

    The table is created only once `sample_columns` has a record to sample, and its schema never
    changes. Records with a missing id or a type mismatch are quarantined. Loaded rows, pull state
    and processed pages are committed atomically.
    """
    with warehouse.atomic() as txn:
        state = PullState(txn, CURSOR_LOAD)
        table = txn.table(INFERRED_TABLE)
        pages_df = get_unprocessed_pages(
            txn.read("contact_pages"), txn.table(INFERRED_PAGES_TABLE)
        )
        existing_fields = [
            field for field in table.schema if field.name not in RECORD_COLUMNS
        ]
        inferred_fields = existing_fields if table.exists else sample_columns(pages_df)
        fields = inferred_fields or []
        columns = PropertyColumns(
            {get_property_name(field): field.name for field in fields}
        )

        validated_df, eligible_df = _validate_records(
            pages_df, fields, columns, state.mark
        )
        quarantine_rejected(txn.table(INFERRED_QUARANTINE_TABLE), validated_df)
        load_result = LoadResult.of(
            eligible_df if inferred_fields is None else table.append(eligible_df),
            columns,
            "updatedat",
        )
        mark_pages_processed(txn.table(INFERRED_PAGES_TABLE), pages_df)
        last_page = (
            validated_df.where("readable")
            .orderBy(desc("page_id"))
            .select("next_after")
            .first()
        )
        state.advance(
            load_result.latest, last_page.next_after if last_page else state.cursor
        )
    return load_result, state.mark


def sample_columns(pages_df: DataFrame) -> list[StructField] | None:
    """Infer one field per property of the first landed record; return None if there are no records.

    JSON integers and booleans map to bigint, other numbers to double, and the rest to string.
    """
    json_types = _infer_first_record_types(pages_df)
    if json_types is None:
        return None
    columns = assign_columns(json_types, SHORT_NAME_MAX_LENGTH, POSITION_COLUMNS)
    return [
        StructField(
            columns[name],
            _NUMERIC_KINDS.get(json_type, StringType()),
            metadata=build_property_metadata(name),
        )
        for name, json_type in json_types.items()
    ]


def _infer_first_record_types(pages_df: DataFrame) -> dict[str, str] | None:
    """Return the JSON type of each property in the first record, or None if there are no records.

    Page ids are scanned in exponentially growing ranges to limit parsing of later pages.
    """
    (start_id, max_id), range_size = (
        pages_df.agg(F.min("page_id"), F.max("page_id")).first(),
        1,
    )
    while start_id is not None and start_id <= max_id:
        range_size *= _SEARCH_GROWTH_FACTOR
        batch_df = pages_df.where(
            col("page_id").between(start_id, min(start_id + range_size - 1, max_id))
        )
        types_df = (
            parse_pages(batch_df, ALL_PROPERTIES, mark_bare_values=True)
            .where(size("results") > 0)
            .select("page_id", col("results")[0]["properties"].alias("properties"))
            .orderBy("page_id")
            .limit(1)
            .select(explode_outer("properties"))
            .select("key", value_json_type(col("value")))
        )
        if rows := collect_at_most(
            types_df, MAX_COLUMNS, "properties in the sample record"
        ):
            return {name: json_type for name, json_type in rows if name is not None}
        start_id += range_size
    return None


def _validate_records(
    pages_df: DataFrame,
    fields: list[StructField],
    columns: PropertyColumns,
    watermark: datetime | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized validation results and the typed records to append."""

    def is_eligible(updated_at: Column) -> Column:
        return updated_at >= timestamp_literal(watermark) if watermark else lit(True)

    def find_validation_error(record: Column) -> Column:
        type_error = _first_type_error(record["properties"], fields)
        missing_id_error = when(~is_filled(record["id"]), fault("missing_id"))
        return missing_id_error.when(is_eligible(record["updatedat"]), type_error)

    validated_df = scratch_table(
        validate_pages(pages_df, columns, find_validation_error, mark_bare_values=True)
    )
    typed_columns = (
        _cast_value(col("properties")[field.name], field).alias(
            field.name, metadata=field.metadata
        )
        for field in fields
    )
    eligible_df = accepted(validated_df).where(is_eligible(col("updatedat")))
    return validated_df, eligible_df.select(
        *CORE_COLUMNS, *typed_columns, *POSITION_COLUMNS
    )


def _cast_value(tagged_value: Column, field: StructField) -> Column:
    """Cast a value to the field's data type, returning null if the cast fails."""
    text = value_text(tagged_value)
    if isinstance(field.dataType, LongType):
        bool_as_int = (text == "true").cast("bigint")
        return when(value_json_type(tagged_value) == "boolean", bool_as_int).otherwise(
            whole_number(text)
        )
    return decimal_number(text) if isinstance(field.dataType, DoubleType) else text


def _first_type_error(properties: Column, fields: list[StructField]) -> Column:
    """Return the error for the first value that fails its numeric cast, or null if none fails."""

    def check_type(field: StructField) -> Column:
        value = properties[field.name]
        cast_failed = value.isNotNull() & _cast_value(value, field).isNull()
        return when(cast_failed, fault("misfit_value", value_text(value)))

    numeric_fields = [
        field for field in fields if field.dataType in _NUMERIC_KINDS.values()
    ]
    return coalesce(*map(check_type, numeric_fields), lit(None))
