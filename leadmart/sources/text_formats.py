"""Readers for the native JSON and CSV formats delivered by the CRM and the office."""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from leadmart.functions.text import quoted
from leadmart.sources.schemas import MISSING_MARKERS, NUMERIC_TITLES, SCHEMAS

# Spreadsheet CSV dialect: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

MISNAMED_FILE = "misnamed_file"

_PAGE_FILE_NAME = r"\A(\d+)-(\d+)(?:-(.+))?\.json\z"


def read_page_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read successful API responses saved as `<pull id>-<page id>[-<request cursor>].json`.

    A file with any other name has no position in the page order. It becomes an unparseable page
    with endpoint `MISNAMED_FILE`, its name as the body and negative ids hashed from that name.
    """
    file_name = col("_metadata.file_name")
    pull_id, page_id, cursor = (
        regexp_extract(file_name, _PAGE_FILE_NAME, n) for n in (1, 2, 3)
    )
    pull_id = pull_id.try_cast("bigint")
    page_id = page_id.try_cast("bigint")
    is_page = pull_id.isNotNull() & page_id.isNotNull()
    surrogate_id = xxhash64(file_name).bitwiseOR(-(1 << 63))
    return reader.text(path, wholetext=True).select(
        when(is_page, page_id).otherwise(surrogate_id).alias("page_id"),
        when(is_page, pull_id).otherwise(surrogate_id).alias("pull_id"),
        when(is_page, "list").otherwise(MISNAMED_FILE).alias("endpoint"),
        when(cursor != "", cursor).alias("request_after"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        when(is_page, 200).alias("http_status"),
        when(is_page, col("value"))
        .otherwise(_decode_file_name(file_name))
        .alias("body"),
    )


def read_catalogue_json(reader: DataFrameReader, path: str) -> DataFrame:
    """Read the CRM's property catalogue, a JSON array of objects with a name and a label."""
    properties = reader.json(
        path, "name string, label string", multiLine=True, mode="FAILFAST"
    )
    return properties.toDF("property_name", "property_label")


def read_state_json(reader: DataFrameReader, path: str) -> DataFrame:
    """Read a state file like {"contacts": {"after": ..., "timestamp": ...}}.

    Return no rows if the file is malformed.
    """
    states = from_json("value", "map<string, struct<after: string, timestamp: string>>")
    return (
        reader.text(path, wholetext=True)
        .select(explode(states).alias("state_key", "state"))
        .selectExpr(
            "state_key", "state.after AS after_cursor", "state.timestamp AS high_water"
        )
    )


def read_lookup_csv(reader: DataFrameReader, path: str) -> DataFrame:
    """The vehicle lookup from one file with the header Original Entry,Make,Model."""
    entries = _read_strict_csv(
        reader, path, "`Original Entry` string, Make string, Model string"
    )
    first_data_line = 2
    return entries.select(monotonically_increasing_id() + first_data_line, "*").toDF(
        "line_no", "original_entry", "make", "model"
    )


def read_coefficients_csv(reader: DataFrameReader, path: str) -> DataFrame:
    """Files with the header Feature,Coefficient; each is one set, named like the file."""
    return _read_strict_csv(reader, path, "Feature string, Coefficient double").select(
        regexp_replace("_metadata.file_name", r"\.csv$", "").alias("set_name"),
        col("Feature").alias("feature"),
        col("Coefficient").alias("coefficient"),
    )


def read_csv_lines(reader: DataFrameReader, path: str) -> DataFrame:
    """Read CSV files as raw lines, with line ids that increase within each file."""
    return reader.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        "_metadata.file_name",
        col("value").alias("line_text"),
    )


def read_settlements_csv(
    reader: DataFrameReader, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a settlements CSV whose headers are column names or display names such as Make or Year.

    Missing and extra columns are allowed. Declared columns are cast to their types; markers like
    NA and values that fail the cast become null. If the id columns are absent, row_id follows line
    order and case_id is a row hash, which keeps the holdout split stable when rows are reordered.
    Large files are split across tasks unless `multi_line` is set. Without it, a line with an
    unclosed quote fails the read, since splitting at that line would corrupt the row.
    """
    has_unclosed_quote = regexp_count("value", lit('"')) % 2 == 1
    if not multi_line and (line := reader.text(path).where(has_unclosed_quote).first()):
        raise ValueError(
            f"The line {line.value[:80]!r} leaves a quote open. "
            "If values span lines, name the sheet settlements.multiline.csv."
        )
    types = {
        column.name: column.dataType
        for column in StructType.fromDDL(SCHEMAS["settlements"])
    }
    header_to_name = {name: name for name in types}
    header_to_name |= {header.lower(): name for name, header in NUMERIC_TITLES.items()}
    raw_df = reader.options(
        **CSV_OPTIONS, multiLine=multi_line, enforceSchema="false"
    ).csv(path)

    columns = {}
    for header in raw_df.columns:
        name, text = header_to_name.get(header.lower(), header), col(quoted(header))
        if name in NUMERIC_TITLES:
            # Some tools export integers as floats (1.0) when the column contains nulls.
            text = regexp_replace(text, r"\.0+\z", "")
        cleaned = when(~text.isin(*MISSING_MARKERS), text)
        columns[name] = cleaned.try_cast(types.get(name, "string"))
    default_ids = {
        "row_id": monotonically_increasing_id(),
        "case_id": xxhash64(*(columns[name] for name in sorted(columns))),
    }
    return raw_df.select(
        *(column.alias(name) for name, column in (default_ids | columns).items())
    )


def _decode_file_name(file_name: Column) -> Column:
    """Decode a file name, which Spark reports in percent-encoded URI form."""
    return coalesce(try_url_decode(replace(file_name, lit("+"), lit("%2B"))), file_name)


def _read_strict_csv(reader: DataFrameReader, path: str, schema: str) -> DataFrame:
    """Read CSV, failing if the header or types do not match the schema."""
    reader = reader.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
