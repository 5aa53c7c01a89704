"""Helpers for strings, column names and paths."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, struct, trim

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def struct_of(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + re.sub(r"([\\'])", r"\\\1", text) + "'"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark reads the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_filled(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty. The result is never null."""
    return coalesce(as_column(text) != "", lit(False))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase a string for matching free-text input."""
    return lower(trim(text))
