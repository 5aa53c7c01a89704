"""Load sequence numbers, which break ties between contact versions with the same update time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from leadmart.functions.text import quoted
from leadmart.functions.times import timestamp_literal, utc_now
from leadmart.ingest.columns import POSITION_COLUMNS
from leadmart.operators.joins import join_dimension
from leadmart.operators.sizing import collect_at_most, create_local_df
from leadmart.sources.tables import Table

# Each load stores its last sequence number in the commit metadata, saving the next a table scan.
LAST_LOAD_SEQ_KEY = "last_stamp"

# Maximum number of page id ranges per load. Each range covers about a million ids.
MAX_PAGE_RANGES = 1_000_000
_PAGE_RANGE_BITS = 20

# Subtracting this offset keeps a sequence number unique and ranks it below all regular ones.
_DEMOTION_OFFSET = 1 << 62


def with_load_metadata(df: DataFrame, table: Table) -> tuple[DataFrame, int]:
    """Add `loaded_at` and a `load_seq` that increases in landing order, above the table's maximum.

    The sequence number is derived from the page id and record number, skipping large gaps between
    page ids, so no sort is needed. Those columns are read twice, so pass a materialized DataFrame.
    Return the resulting DataFrame and an inclusive upper bound on its `load_seq`.
    """
    with_range = df.withColumn("_stretch", shiftright("page_id", _PAGE_RANGE_BITS))
    range_bounds = with_range.groupBy("_stretch").agg(
        F.min("page_id"), F.max("page_id"), F.max("record_no") + 1
    )
    page_ranges = []
    last_seq = _get_last_load_seq(table)
    for range_id, first_page, last_page, page_size in sorted(
        collect_at_most(
            range_bounds,
            MAX_PAGE_RANGES,
            "far apart page ids; load them in several runs",
        )
    ):
        page_ranges.append((range_id, last_seq + 1, first_page, page_size))
        last_seq += (last_page - first_page + 1) * page_size

    schema = (
        "_stretch bigint, _first_stamp bigint, _first_page bigint, _per_page bigint"
    )
    load_seq = expr("_first_stamp + (page_id - _first_page) * _per_page + record_no")
    joined = join_dimension(
        with_range, create_local_df(df.sparkSession, page_ranges, schema), ["_stretch"]
    )
    metadata_cols = load_seq.alias("load_seq"), timestamp_literal(utc_now()).alias(
        "loaded_at"
    )
    return joined.select(*map(quoted, df.columns), *metadata_cols), last_seq


def demote_superseded_rows(df: DataFrame, table: Table) -> DataFrame:
    """Lower a row's `load_seq` if the table already has the same version from a later page.

    A stream can process files out of order, which must not affect which version takes precedence.
    Usually there is no later page in the table, so Parquet statistics skip all of its data.
    """
    if "page_id" not in table.schema.names:
        return df
    version_key = struct("id", "updatedat", isnull("createdat").alias("incomplete"))
    latest_positions = (
        table.read()
        .where(col("page_id") > df.agg(F.min("page_id")).first()[0])
        .groupBy(version_key.alias("_version"))
        .agg(F.max(struct(*POSITION_COLUMNS)).alias("_last_place"))
    )
    is_superseded = col("_last_place") > struct(*POSITION_COLUMNS)
    return (
        join_dimension(
            df.withColumn("_version", version_key), latest_positions, ["_version"]
        )
        .withColumn(
            "load_seq",
            col("load_seq") - when(is_superseded, _DEMOTION_OFFSET).otherwise(0),
        )
        .select(*map(quoted, df.columns))
    )


def _get_last_load_seq(table: Table) -> int:
    if LAST_LOAD_SEQ_KEY in table.commit.notes:
        return table.commit.notes[LAST_LOAD_SEQ_KEY]
    if not table.exists:
        return 0
    return table.read().agg(zeroifnull(F.max("load_seq"))).first()[0]
