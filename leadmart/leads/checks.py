"""Data quality checks for unparseable counts and timestamps that would otherwise become null."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, when

from leadmart.functions.numbers import whole_number
from leadmart.functions.text import struct_of
from leadmart.functions.times import iso_time
from leadmart.leads.staging import COUNT_COLUMNS

log = logging.getLogger(__name__)

MALFORMED_COUNT = "malformed_values"

# Expected type of each raw string column that the lead models parse.
EXPECTED_TYPES = {
    **dict.fromkeys(COUNT_COLUMNS, "integer"),
    "hs_last_sales_activity_date": "timestamp",
}

_PARSERS = {"integer": whole_number, "timestamp": iso_time}


class MalformedValueError(ValueError):
    """Raised in strict mode when a value cannot be parsed."""


def malformed_values(
    contacts: DataFrame, columns: Sequence[str] = tuple(EXPECTED_TYPES)
) -> DataFrame:
    """Return one row per contact and column whose value fails to parse. Nulls are valid."""

    def build_error_struct(col_name: str) -> Column:
        expected_type = lit(EXPECTED_TYPES[col_name])
        error_struct = struct_of(
            column_name=lit(col_name), raw_value=col_name, expected=expected_type
        )
        return when(_is_malformed(col_name), error_struct)

    errors = inline(array(*map(build_error_struct, columns)))
    check_results = contacts.select(col("id").alias("contact_id"), errors)
    return check_results.where(col("column_name").isNotNull())


def require_no_malformed_values(errors: DataFrame) -> None:
    """Raise `MalformedValueError` with an example if `malformed_values` returned any rows."""
    if error := errors.first():
        raise MalformedValueError(
            f"Contact {error.contact_id!r} has {error.raw_value!r} in {error.column_name}, "
            f"which is no {error.expected}."
        )


def with_malformed_count(contacts: DataFrame) -> DataFrame:
    """Add a per-contact `malformed_values` count for downstream reporting."""
    flags = (_is_malformed(col_name).cast("int") for col_name in EXPECTED_TYPES)
    return contacts.withColumn(MALFORMED_COUNT, sum(flags))


def report_malformed(leads: DataFrame) -> None:
    """Log a warning if `with_malformed_count` found values that non-strict mode sets to null."""
    if count := leads.agg(F.sum(MALFORMED_COUNT)).first()[0]:
        log.warning(
            "%d malformed values became null; malformed_lead_values lists them", count
        )


def _is_malformed(col_name: str) -> Column:
    return isnotnull(col_name) & _PARSERS[EXPECTED_TYPES[col_name]](col_name).isNull()
