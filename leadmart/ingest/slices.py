"""Time slices that keep each CRM search below its result limit."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    shiftright,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
)

from leadmart.functions.numbers import truncated_quotient
from leadmart.functions.text import ColumnOrName, as_column
from leadmart.functions.times import MICROS_PER_DAY, timestamp_literal, to_micros
from leadmart.ingest.pages import MODIFIED_PROPERTY
from leadmart.operators.joins import join_dimension
from leadmart.operators.lineage import materialize

EXTRACTION_START = datetime(2020, 1, 1, tzinfo=UTC)
SLICE_MICROS = 7 * MICROS_PER_DAY
SEARCH_LIMIT = 10_000
PAGE_SIZE = 100

_BISECTIONS_PER_PASS = 10


@dataclass(frozen=True)
class SlicePlan:
    """Half-open seven-day slices from `start`. The last slice is clipped to `end`, if set."""

    start: datetime = EXTRACTION_START
    end: datetime | None = None

    def covers(self, timestamp: ColumnOrName) -> Column:
        """Return whether the timestamp falls within any slice."""
        has_started = as_column(timestamp) >= timestamp_literal(self.start)
        return (
            has_started & (as_column(timestamp) < timestamp_literal(self.end))
            if self.end
            else has_started
        )

    def number_of(self, timestamp: ColumnOrName) -> Column:
        """Return the zero-based slice number for a timestamp covered by the plan."""
        offset_micros = unix_micros(timestamp) - to_micros(self.start)
        return truncated_quotient(offset_micros, SLICE_MICROS).cast("int")

    def start_of(self, slice_no: Column) -> Column:
        """Return the inclusive start timestamp of a slice."""
        return timestamp_micros(
            slice_no.cast("bigint") * SLICE_MICROS + to_micros(self.start)
        )

    def end_of(self, slice_no: Column) -> Column:
        """Return the exclusive end timestamp of a slice."""
        next_start = self.start_of(slice_no + 1)
        return (
            least(next_start, timestamp_literal(self.end)) if self.end else next_start
        )

    def slices(self, spark: SparkSession) -> DataFrame:
        """Return one row per slice. Requires `end` to be set."""
        n_slices = -((to_micros(self.start) - to_micros(self.end)) // SLICE_MICROS)
        slice_no = col("id")
        return spark.range(max(n_slices, 0), numPartitions=1).select(
            slice_no.cast("int").alias("slice_no"),
            self.start_of(slice_no).alias("slice_start"),
            self.end_of(slice_no).alias("slice_end"),
        )


def slice_volumes(
    versions: DataFrame, plan: SlicePlan, row_cap: int = SEARCH_LIMIT
) -> DataFrame:
    """Count the rows and distinct contacts modified per slice, and flag slices over `row_cap`."""
    slice_counts = (
        versions.where(plan.covers(MODIFIED_PROPERTY))
        .groupBy(plan.number_of(MODIFIED_PROPERTY).alias("slice_no"))
        .agg(count("*").alias("row_count"), count_distinct("id").alias("contacts"))
    )
    return (
        plan.slices(versions.sparkSession)
        .join(slice_counts, "slice_no", "left")
        .fillna(0, ["row_count", "contacts"])
        .withColumn("over_cap", col("row_count") > row_cap)
    )


def split_crowded_slices(
    versions: DataFrame,
    plan: SlicePlan,
    row_caps: Sequence[int] = (SEARCH_LIMIT, PAGE_SIZE),
) -> DataFrame:
    """For each row cap, recursively bisect oversized slices and return the non-empty leaf slices.

    An oversized one-millisecond slice cannot be bisected and is flagged `over_cap` instead.

    A week can be bisected 30 times. To avoid recounting after every split, each pass counts rows
    per bucket ten levels down and rolls those counts up to the intermediate levels. Only rows in
    buckets that are still oversized go on to the next pass.
    """
    row_cap = col("row_cap")
    row_count = col("rows")
    is_root_or_parent_split = col("parent_rows").isNull() | (
        col("parent_rows") > row_cap
    )
    return (
        _roll_up_spans(_count_rows_by_bucket(versions, plan, min(row_caps)))
        .withColumn("row_cap", explode(lit(list(row_caps))))
        .where(
            is_root_or_parent_split
            & (row_count > 0)
            & ((row_count <= row_cap) | (col("length") == 1))
        )
        .select(
            row_cap,
            timestamp_millis("start").alias("slice_start"),
            timestamp_millis(col("start") + col("length")).alias("slice_end"),
            "halvings",
            row_count.alias("row_count"),
            (row_count > row_cap).alias("over_cap"),
        )
    )


def _count_rows_by_bucket(
    versions: DataFrame, plan: SlicePlan, row_cap: int
) -> DataFrame:
    """Count `rows` per bucket in each pass. A bucket starts at `millis` in a span at `depth`."""
    slice_no = plan.number_of(timestamp_millis("millis"))
    start = unix_millis(plan.start_of(slice_no))
    end = unix_millis(plan.end_of(slice_no))
    counts_by_millis = (
        versions.where(plan.covers(MODIFIED_PROPERTY))
        .groupBy(unix_millis(MODIFIED_PROPERTY).alias("millis"))
        .agg(count("*").alias("rows"))
        .withColumns({"start0": start, "length0": end - start})
    )
    start_col = f"start{_BISECTIONS_PER_PASS}"
    length_col = f"length{_BISECTIONS_PER_PASS}"
    pass_results = []
    for depth in range(0, (SLICE_MICROS // 1000).bit_length(), _BISECTIONS_PER_PASS):
        bucketed = materialize(
            _bisect_spans(counts_by_millis).select(
                *counts_by_millis.columns, start_col, length_col
            )
        )
        aggregated = bucketed.groupBy("start0", "length0", start_col).agg(
            F.sum("rows").alias("rows")
        )
        bucket_counts = materialize(aggregated.withColumn("depth", lit(depth)))
        pass_results.append(bucket_counts.withColumnRenamed(start_col, "millis"))
        oversized = bucket_counts.where(col("rows") > row_cap).select(start_col)
        if oversized.isEmpty():
            break
        counts_by_millis = join_dimension(
            bucketed, oversized, [start_col], "left_semi"
        ).selectExpr(
            "millis", "rows", f"{start_col} AS start0", f"{length_col} AS length0"
        )
    return reduce(DataFrame.union, pass_results)


def _bisect_spans(spans: DataFrame) -> DataFrame:
    """Bisect (`start0`, `length0`) toward `millis`, adding start and length columns per level."""
    exprs = []
    for level in range(_BISECTIONS_PER_PASS):
        start, length = f"start{level}", f"length{level}"
        half = f"shiftright({length}, 1)"
        in_first_half = f"millis < {start} + {half}"
        exprs.append(
            f"if({in_first_half}, {start}, {start} + {half}) AS start{level + 1}"
        )
        exprs.append(
            f"if({in_first_half}, {half}, {length} - {half}) AS length{level + 1}"
        )
    return spans.selectExpr("*", *exprs)


def _roll_up_spans(bucket_counts: DataFrame) -> DataFrame:
    """Roll up bucket counts into a row count and parent row count for each slice and sub-span."""
    ancestors = ", ".join(
        f"(depth + {level} AS cuts, start{level} AS start, length{level} AS length)"
        for level in range(_BISECTIONS_PER_PASS)
    )
    parents = (
        _bisect_spans(bucket_counts)
        .selectExpr("millis", "rows", f"inline(array({ancestors}))")
        .withColumn("half", shiftright("length", 1))
        .groupBy("cuts", "start", "length", "half")
        .agg(
            F.sum("rows").alias("total"),
            expr("sum(if(millis < start + half, rows, 0))").alias("early"),
        )
    )
    parent_and_children_expr = """stack(3,
        cuts = 0,   start,        length,        cuts,     total,         NULL,
        length > 1, start,        half,          cuts + 1, early,         total,
        length > 1, start + half, length - half, cuts + 1, total - early, total
    ) AS (is_candidate, start, length, halvings, rows, parent_rows)"""
    return parents.selectExpr(parent_and_children_expr).where("is_candidate")
