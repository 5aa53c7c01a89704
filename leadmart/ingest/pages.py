"""Parse landed API pages into contact records.

A page is readable if its HTTP status is 200 and its entire body is a single JSON object with a
`results` array. The array's elements are the page's records. A record is valid if it has an id and
its `createdAt` and `updatedAt` are each either missing or a valid ISO timestamp.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from leadmart.functions.text import is_filled, struct_of
from leadmart.functions.times import iso_time

MODIFIED_PROPERTY = "hs_lastmodifieddate"
ALL_PROPERTIES = MapType(StringType(), StringType())

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Unicode noncharacters, which are reserved for internal use by applications.
_MARKER = "\ufdd0\ufdef"
_MARKER_IN_JSON = json.dumps(_MARKER).strip('"')

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_VALUE_END = r"\s*+[,}\]]"

# Starting at the end of the previous match, capture everything up to the next number or boolean,
# then the value itself. Strings are consumed whole, so digits inside them never match.
_STRING = r'"(?>[^"\\]*)(?:\\.[^"\\]*+)*+"'
_UP_TO_BARE_VALUE = (
    rf'\G((?:{_STRING}|[^"\-0-9tf]++)*+)(true|false|{_NUMBER})(?={_VALUE_END})'
)

# Spark preserves integers and short decimals verbatim, but reads 1.50 as "1.5" and
# 12345678.5 as "1.23456785E7".
_ROUND_TRIP_NUMBER = r"(?:0|-?[1-9]\d*+|-?\d{1,7}\.\d[1-9]?)"
_NON_ROUND_TRIP_VALUE = (
    rf":\s*+(?={_NUMBER}{_VALUE_END})(?!{_ROUND_TRIP_NUMBER}{_VALUE_END})"
)


def build_properties_schema(names: Iterable[str]) -> StructType:
    """Build a schema that reads only the given properties, matched by exact name."""
    return StructType([StructField(name, StringType()) for name in names])


def parse_pages(
    pages: DataFrame,
    properties_schema: DataType | None = None,
    mark_bare_values: bool = False,
) -> DataFrame:
    """Add each page's `results` and its cursor `next_after`; both are null if it is unreadable.

    `properties_schema` is `ALL_PROPERTIES`, the result of `build_properties_schema`, or None to
    skip properties. Values are read as strings: JSON strings are decoded, and numbers and booleans
    are kept verbatim. `mark_bare_values` prefixes numbers and booleans with a marker; use
    `value_text` and `value_json_type` to recover the value and its JSON type.
    """
    body = col("body")
    if mark_bare_values:
        body = _quote_bare_values(body, _MARKER_IN_JSON)
    elif properties_schema is not None:
        body = when(
            body.rlike(_NON_ROUND_TRIP_VALUE), _quote_bare_values(body)
        ).otherwise(body)
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the body in an
    # array with a sentinel: the body is a single value only if the sentinel is the second element.
    wrapped_body = concat(
        lit('{"frame":['), body, lit(f',{{"{_MARKER_IN_JSON}":"end"}}]}}')
    )
    parsed = when(
        col("http_status") == 200,
        from_json(
            wrapped_body, _build_wrapper_schema(properties_schema), _STRICT_JSON_OPTIONS
        ),
    )
    page = get("_parsed.frame", 0)
    sentinel = get("_parsed.frame", 1)
    is_readable = (
        isnull("_parsed.corrupt")
        & sentinel[_MARKER].isNotNull()
        & page["results"].isNotNull()
    )
    content = struct_of(
        results=page["results"], next_after=page["paging"]["next"]["after"]
    )
    # Use a generator so the optimizer does not duplicate the JSON parsing in downstream filters.
    return pages.withColumn("_parsed", parsed).select(
        *pages.columns, inline_outer(when(is_readable, array(content)))
    )


def parse_record_header(raw_record: Column) -> dict[str, Column]:
    """Extract the id and the raw and parsed timestamps from an element of `results`."""
    return {
        "id": raw_record["id"],
        "created_text": raw_record["createdAt"],
        "updated_text": raw_record["updatedAt"],
        "createdat": iso_time(raw_record["createdAt"]),
        "updatedat": iso_time(raw_record["updatedAt"]),
    }


def record_fault(header: Column) -> Column:
    """Return the first validation error in a struct of `parse_record_header` fields, or null."""

    def check_timestamp(reason: str, text: Column, timestamp: Column) -> Column:
        return when(text.isNotNull() & timestamp.isNull(), fault(reason, text))

    return coalesce(
        when(~is_filled(header["id"]), fault("missing_id")),
        check_timestamp("bad_created_at", header["created_text"], header["createdat"]),
        check_timestamp("bad_updated_at", header["updated_text"], header["updatedat"]),
    )


def fault(reason: str, bad_value: Column | None = None) -> Column:
    """Build a validation error struct with the rejection reason and the invalid value, if any."""
    return struct_of(reason=lit(reason), bad_value=lit(bad_value).cast("string"))


def explode_records(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per record with its page's columns; an empty page yields one null record."""
    header = parse_record_header(col("record"))
    return (
        parsed_pages.select(
            "*", posexplode_outer("results").alias("record_no", "record")
        )
        .withColumns(header)
        .withColumn("is_valid", record_fault(struct(*header)).isNull())
        .drop("body", "results", "created_text", "updated_text")
    )


def parse_landed_records(
    pages: DataFrame,
    properties_schema: DataType | None = None,
    mark_bare_values: bool = False,
) -> DataFrame:
    """Return all records from readable pages, including duplicates and invalid records.

    Each row has its page's columns plus `record_no`, `id`, `createdat` and `updatedat` (null
    unless valid ISO timestamps), `is_valid` and, if `properties_schema` is given, `properties`.
    """
    records = explode_records(parse_pages(pages, properties_schema, mark_bare_values))
    if properties_schema is not None:
        records = records.withColumn("properties", col("record.properties"))
    return records.where(col("record_no").isNotNull()).drop("record")


def value_text(marked_value: Column) -> Column:
    """Strip the marker from a property value parsed with `mark_bare_values`."""
    return replace(marked_value, lit(_MARKER))


def value_json_type(marked_value: Column) -> Column:
    """Return a marked value's JSON type: "null", "string", "boolean", "float" or "integer"."""
    return (
        when(marked_value.isNull(), "null")
        .when(~marked_value.startswith(_MARKER), "string")
        .when(marked_value.isin(_MARKER + "true", _MARKER + "false"), "boolean")
        .when(marked_value.rlike("[.eE]"), "float")
        .otherwise("integer")
    )


def _quote_bare_values(body: Column, prefix: str = "") -> Column:
    """Quote every number and boolean in a JSON document so that Spark preserves them verbatim."""
    escaped_prefix = prefix.replace("\\", "\\\\")
    return regexp_replace(body, _UP_TO_BARE_VALUE, f'$1"{escaped_prefix}$2"')


def _build_wrapper_schema(properties_schema: DataType | None) -> StructType:
    record_schema = build_properties_schema(["id", "createdAt", "updatedAt"])
    if properties_schema is not None:
        record_schema.add("properties", properties_schema)
    paging_schema = StructType().add("next", build_properties_schema(["after"]))
    page_schema = (
        build_properties_schema([_MARKER])
        .add("results", ArrayType(record_schema))
        .add("paging", paging_schema)
    )
    return build_properties_schema(["corrupt"]).add("frame", ArrayType(page_schema))
