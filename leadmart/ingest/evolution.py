"""Column-level reports on the raw table's schema evolution after a catalogue change."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, col, count, inline, isnotnull, lit
from pyspark.sql.types import StructField

from leadmart.contacts.current import get_latest_versions
from leadmart.functions.text import quoted
from leadmart.ingest.columns import (
    CORE_COLUMNS,
    LOAD_METADATA_COLUMNS,
    get_property_name,
)
from leadmart.ingest.pages import MODIFIED_PROPERTY
from leadmart.ingest.raw_table import LoadResult
from leadmart.operators.sizing import create_local_df


def build_column_report(existing_df: DataFrame, load_result: LoadResult) -> DataFrame:
    """Report each column's origin and non-null counts in old and new rows, skipping load metadata.

    The origin is "added" for new columns, "kept" if the load still populates them, else "retired".
    """
    loaded_columns = {*CORE_COLUMNS, MODIFIED_PROPERTY, *load_result.columns.values()}
    existing_columns = set(existing_df.columns)

    # A property with the same name as a typed column, e.g. createdat, is reported as that column.
    fields: dict[str, StructField] = {}
    for field in load_result.rows.schema:
        if field.name not in LOAD_METADATA_COLUMNS:
            fields.setdefault(get_property_name(field), field)

    def classify_origin(column: str) -> str:
        if column not in existing_columns:
            return "added"
        return "kept" if column in loaded_columns else "retired"

    column_info_df = create_local_df(
        existing_df.sparkSession,
        [
            (position, name, field.dataType.simpleString(), classify_origin(field.name))
            for position, (name, field) in enumerate(fields.items())
        ],
        "position int, source_name string, column_type string, origin string",
    )
    columns = [field.name for field in fields.values()]
    return (
        column_info_df.join(
            _count_non_null_values(existing_df, columns, "old_filled"), "position"
        )
        .join(
            _count_non_null_values(load_result.rows, columns, "new_filled"), "position"
        )
        .drop("position")
    )


def get_current_values(raw_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Unpivot the given properties, such as backfilled ones, from each contact's latest version.

    Return one row per contact and non-null value, with the contact's row count in `raw_rows`.
    """
    names = lit(list(columns)).cast("array<string>")
    values = array(*(col(quoted(column)) for column in columns.values())).cast(
        "array<string>"
    )
    pairs = arrays_zip(names.alias("property_name"), values.alias("property_value"))
    return (
        get_latest_versions(raw_df)
        .join(raw_df.groupBy("id").agg(count("*").alias("raw_rows")), "id")
        .select("id", inline(pairs), "updatedat", "raw_rows")
        .where(isnotnull("property_value"))
    )


def _count_non_null_values(
    df: DataFrame, columns: list[str], output_column: str
) -> DataFrame:
    """Count non-null values per column, keyed by `position`. Missing columns count as 0."""
    available_columns = set(df.columns)
    count_exprs = (
        f"count({quoted(column)})" if column in available_columns else "0L"
        for column in columns
    )
    return df.selectExpr(
        f"posexplode(array({', '.join(count_exprs)})) AS (position, {output_column})"
    )
