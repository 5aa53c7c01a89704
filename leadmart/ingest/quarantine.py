"""Validate pages and records, and quarantine bad input so that it never fails a load."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    exists,
    expr,
    from_json,
    inline_outer,
    isnotnull,
    isnull,
    transform,
    when,
)
from pyspark.sql.types import MapType

from leadmart.functions.text import struct_of
from leadmart.ingest.pages import (
    build_properties_schema,
    parse_pages,
    record_fault,
    parse_record_header,
)
from leadmart.sources.tables import Table
from leadmart.sources.text_formats import MISNAMED_FILE

QUARANTINE_TABLE = "contact_quarantine"


def validate_pages(
    pages: DataFrame,
    columns: Mapping[str, str] | MapType | None = None,
    validator: Callable[[Column], Column] = record_fault,
    mark_bare_values: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse and validate pages in one pass; filter the result with `accepted` or `rejected`.

    Returns one row per record, plus one per page without records. The `properties` column is a
    struct of the properties in `columns`, renamed by that mapping, or a map of all properties if
    `columns` is `ALL_PROPERTIES`. `validator` receives a struct of the record's header and these
    properties. `keep` lists extra page columns to pass through. Only pages with a rejected record
    are parsed a second time, to extract that record's raw JSON.
    """
    source_schema = target_schema = columns or None
    if columns and isinstance(columns, Mapping):
        source_schema, target_schema = build_properties_schema(
            columns
        ), build_properties_schema(columns.values())

    def parse_record(raw_record: Column, record_no: Column) -> Column:
        fields = {"record_no": record_no, **parse_record_header(raw_record)}
        if columns:
            fields["properties"] = raw_record["properties"].cast(target_schema)
        return struct_of(**fields)

    def validate_record(record: Column) -> Column:
        return struct_of(record=record, fault=validator(record))

    has_errors = exists("judged", lambda result: result["fault"].isNotNull())
    records_json = from_json("body", "results array<string>")["results"]
    is_unreadable = col("results").isNull()
    page_reason = (
        when(col("endpoint") == MISNAMED_FILE, "bad_file_name")
        .when(col("http_status") == 200, "bad_body")
        .otherwise("http_error")
    )
    file_name = when(col("page_reason") == "bad_file_name", col("raw_page"))
    raw_payload = when(isnull("judged.fault"), col("raw_page")).otherwise(
        col("raw_record")
    )
    return (
        parse_pages(pages, source_schema, mark_bare_values)
        .withColumn(
            "judged", transform(transform("results", parse_record), validate_record)
        )
        .withColumn("raw_record", when(has_errors, records_json).otherwise(array()))
        .select(
            "page_id",
            *keep,
            "next_after",
            when(is_unreadable, page_reason).alias("page_reason"),
            when(is_unreadable, col("body")).alias("raw_page"),
            arrays_zip("judged", "raw_record").alias("records"),
        )
        .select("*", inline_outer("records"))
        .select(
            "page_id",
            *keep,
            isnull("page_reason").alias("readable"),
            "next_after",
            "judged.record.*",
            coalesce("judged.fault.reason", "page_reason").alias("reason"),
            coalesce("judged.fault.bad_value", file_name).alias("bad_value"),
            raw_payload.alias("raw"),
        )
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated.where(isnotnull("record_no") & isnull("reason"))


def rejected(validated: DataFrame) -> DataFrame:
    """Return unreadable pages and invalid records; `raw` is the page body or the record's JSON."""
    invalid_rows = validated.where(isnotnull("reason"))
    return invalid_rows.select(
        "page_id", "record_no", "id", "reason", "bad_value", "raw"
    )


def quarantine_rejected(table: Table, validated: DataFrame) -> None:
    """Append rejected rows to a quarantine table, skipping those already quarantined."""
    rejected_rows = rejected(validated)
    if table.exists:
        existing_keys = table.read().selectExpr(
            "page_id AS stored_page", "record_no AS stored_record"
        )
        join_condition = expr("page_id = stored_page AND record_no <=> stored_record")
        rejected_rows = rejected_rows.join(existing_keys, join_condition, "left_anti")
    table.append(rejected_rows)
