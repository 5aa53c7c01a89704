"""Mapping of property names to warehouse column names.

Property names may exceed the warehouse's identifier length limit, and may collide when truncated
or compared case-insensitively. Each name is truncated to the limit; on a collision, its suffix is
replaced with a hash of the full name. The full property name is stored in the column metadata, so
column names remain stable when the catalogue changes.
"""

import hashlib
import itertools
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    left,
    lit,
    lower,
    md5,
    row_number,
    substring,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from leadmart.functions.text import quoted

SHORT_NAME_MAX_LENGTH = 63
LONG_NAME_MAX_LENGTH = 300
MAX_COLUMNS = 10_000

CORE_COLUMNS = ("id", "createdat", "updatedat")
POSITION_COLUMNS = ("page_id", "record_no")
RECORD_COLUMNS = (*POSITION_COLUMNS, *CORE_COLUMNS)
LOAD_METADATA_COLUMNS = ("load_seq", "loaded_at", *POSITION_COLUMNS, "slice_no")

_HASH_DIGITS = 16


class PropertyColumns(dict[str, str]):
    """Property-to-column mapping for a table, with helpers that build column expressions."""

    def value(self, name: str) -> Column:
        """Return a property as a string aliased to its name, or null if it has no column."""
        column = col(quoted(self[name])) if name in self else lit(None)
        return column.cast("string").alias(name)

    def filled(self) -> Column:
        """Count the non-null property values in each row."""
        sql_args = ", ".join(f"string({quoted(column)})" for column in self.values())
        return expr(f"size(array_compact(array({sql_args}))) AS filled")

    def filled_chars(self) -> Column:
        """Return the total length of the non-null property values in each row."""
        sql_args = ", ".join(["''", *map(quoted, self.values())])
        return expr(f"bigint(length(concat_ws({sql_args}))) AS filled_chars")


def assign_columns(
    names: Iterable[str], max_length: int, reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Assign each property a case-insensitively unique column, avoiding core and reserved names."""
    used = {column.lower() for column in ("", *CORE_COLUMNS, *reserved)}
    columns = {}
    for name in sorted(names):
        columns[name] = next(
            candidate
            for candidate in _generate_candidate_names(name, max_length)
            if candidate.lower() not in used
        )
        used.add(columns[name].lower())
    return columns


def build_property_metadata(name: str) -> dict[str, str]:
    """Build the column metadata that stores the full property name."""
    return {"property": name}


def get_property_name(field: StructField) -> str:
    """Return the full property name from a field's metadata, falling back to the field name."""
    return field.metadata.get("property", field.name)


def get_text_columns(schema: StructType) -> dict[str, str]:
    """Map property names to their string columns in a raw table, excluding core columns."""
    return {
        get_property_name(field): field.name
        for field in schema
        if isinstance(field.dataType, StringType)
        and field.name.lower() not in CORE_COLUMNS
    }


def truncate_column_names(
    names_df: DataFrame,
    max_lengths: Sequence[int] = (SHORT_NAME_MAX_LENGTH, LONG_NAME_MAX_LENGTH),
) -> DataFrame:
    """Return the truncated name and assigned column per distinct `property_name` and length limit.

    `clash_rank` ranks names that collide case-insensitively after truncation. The first keeps its
    truncated name unless it collides with a core column.
    """
    name = col("property_name")
    truncated_name = col("cut_name")
    collision_window = Window.partitionBy("name_cap", lower(truncated_name)).orderBy(
        name
    )
    keeps_name = (col("clash_rank") == 1) & ~lower(truncated_name).isin(*CORE_COLUMNS)
    # A property name can collide with a hashed column if warehouse data is synced back to the CRM.
    candidate_window = Window.partitionBy("name_cap", lower("first_choice")).orderBy(
        ~keeps_name, name
    )
    column_name = when(row_number().over(candidate_window) == 1, col("first_choice"))
    return (
        names_df.select(name)
        .distinct()
        .withColumn("name_cap", explode(lit(list(max_lengths))))
        .withColumn("cut_name", left(name, "name_cap"))
        .withColumn("was_cut", truncated_name != name)
        .withColumn("clash_rank", row_number().over(collision_window))
        .withColumn(
            "first_choice",
            when(keeps_name, truncated_name).otherwise(_hashed_candidate_name(1)),
        )
        .withColumn("column_name", column_name.otherwise(_hashed_candidate_name(2)))
        .drop("first_choice")
    )


def _generate_candidate_names(name: str, max_length: int) -> Iterator[str]:
    yield name[:max_length]
    for attempt in itertools.count(1):
        digest = hashlib.md5(
            f"{attempt}:{name}".encode(), usedforsecurity=False
        ).hexdigest()
        yield f"{name[: max_length - _HASH_DIGITS - 1]}_{digest[:_HASH_DIGITS]}"


def _hashed_candidate_name(attempt: int) -> Column:
    digest = md5(concat(lit(f"{attempt}:"), "property_name"))
    prefix = left("property_name", col("name_cap") - _HASH_DIGITS - 1)
    return concat(prefix, lit("_"), substring(digest, 1, _HASH_DIGITS))
