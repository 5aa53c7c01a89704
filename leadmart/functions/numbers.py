"""Numeric string parsing and integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

from leadmart.functions.text import ColumnOrName, as_column

# Validate the format first, because Spark's casts also accept tabs, "NaN", "1d" and similar input.
WHOLE_NUMBER = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_NUMBER = r"\A *[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)? *\z"


def whole_number(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer as a bigint; return null on invalid input or overflow."""
    text = as_column(text)
    return when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a double; return null if invalid or not finite."""
    text = as_column(text)
    value = text.try_cast("double")
    return when(text.rlike(DECIMAL_NUMBER) & is_finite(value), value)


def is_finite(number: ColumnOrName) -> Column:
    """Check that a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def truncated_quotient(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))
