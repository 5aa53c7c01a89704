"""CSV parsing and missing-value profiling for manually maintained settlement spreadsheets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    try_divide,
    when,
)

from leadmart.estimator.features import STANDARD_NUMERICS, is_missing_sql
from leadmart.functions.numbers import decimal_number, whole_number
from leadmart.sources.schemas import MISSING_MARKERS

HEADER = "Make,Model,Year,Transmission,Engine,Electrical,Brakes,Structural,HVAC,Amount"

# Maps each export field to its parser, in column order.
FIELDS = {
    "make": col,
    "model": col,
    **dict.fromkeys(STANDARD_NUMERICS, whole_number),
    "amount": decimal_number,
}
USABLE_STATUSES = ("ok", "incomplete")

# A field is either quoted, with inner quotes escaped by doubling, or contains no quotes.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into typed `FIELDS` and a `line_status`, skipping empty and header lines.

    The status is "bad_shape" for invalid quoting or a wrong field count, and "bad_number" for an
    unparseable numeric field; in both cases all values are null. Other lines are "ok", or
    "incomplete" if a value is missing. Spark's CSV reader would silently repair stray quotes, so
    the lines are validated with a regex instead.
    """
    line = col("line_text")
    raw_values = {
        name: _null_if_missing(get("fields", index))
        for index, name in enumerate(FIELDS)
    }
    non_null_count = sum(isnotnull(name).cast("int") for name in FIELDS)
    status = (
        when(~array_size("fields").eqNullSafe(len(FIELDS)), "bad_shape")
        .when(col("readable") < col("written"), "bad_number")
        .when(col("readable") < len(FIELDS), "incomplete")
        .otherwise("ok")
    )
    is_usable = col("line_status").isin(*USABLE_STATUSES)
    return (
        lines.where(~line.isin("", HEADER))
        .withColumn("fields", _split_fields(line))
        .withColumns(raw_values)
        .withColumn("written", non_null_count)
        .withColumns({name: parse(name) for name, parse in FIELDS.items()})
        .withColumn("readable", non_null_count)
        # explode() stops the optimizer from inlining the parsing into downstream filters.
        .withColumn("line_status", explode(array(status)))
        .select(
            *lines.columns,
            "line_status",
            *(when(is_usable, col(name)).alias(name) for name in FIELDS),
        )
    )


def summarize_missing_values(settlements: DataFrame) -> DataFrame:
    """Count, per column, the rows where it is missing and where it is the only missing value.

    The latter, `sole_cause`, is the number of training rows that filling this column would recover.
    """
    indices = range(len(settlements.columns))
    missing_flags = settlements.selectExpr(
        *(
            f"{is_missing_sql(column)} AS gap{i}"
            for i, column in enumerate(settlements.schema)
        )
    ).withColumn("gaps", expr(" + ".join(f"int(gap{i})" for i in indices)))
    totals = missing_flags.select(
        lit(settlements.columns).alias("column_name"),
        array(*(expr(f"count_if(gap{i})") for i in indices)).alias("missing"),
        array(*(expr(f"count_if(gap{i} AND gaps = 1)") for i in indices)).alias(
            "sole_cause"
        ),
        count("*").alias("total_rows"),
        count_if(col("gaps") == 0).alias("complete_rows"),
    )
    column_stats = inline(arrays_zip("column_name", "missing", "sole_cause"))
    return totals.select(column_stats, "total_rows", "complete_rows").select(
        "column_name",
        "missing",
        "sole_cause",
        try_divide("missing", "total_rows").alias("missing_rate"),
        "total_rows",
        "complete_rows",
    )


def _split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields; return null if its quoting is invalid."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    unquoted = transform(
        raw_fields, lambda field: regexp_replace(field, r'\A"|"("|\z)', "$1")
    )
    has_valid_quoting = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(has_valid_quoting, unquoted)


def _null_if_missing(text: Column) -> Column:
    return when(~text.isin(*MISSING_MARKERS), text)
