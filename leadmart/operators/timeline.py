"""Skew-resistant running aggregates over each key's history.

A window partitioned by contact would put a placeholder contact's whole history into one task.
Instead, hot keys are split into consecutive ranges that are processed in parallel. Each range is
also aggregated to one summary row, a second window runs over the summaries, and its result is
merged back into the ranges. Non-hot keys use a regular window.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    greatest,
    isnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from leadmart.functions.text import ColumnOrName, as_column
from leadmart.operators.lineage import materialize
from leadmart.operators.ranges import (
    SAMPLES_PER_RANGE,
    compute_range_bounds,
    sample_for_ranges,
    get_shuffle_partitions,
    with_range_number,
)
from leadmart.operators.ranking import first_per_key

RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the rows strictly before or strictly after the current row.

    `scan` computes it over an ordered window, `summarize` aggregates a range given the value and
    position, and `merge` combines the in-range result with the carry-over from other ranges.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def previous(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return RunningAggregate(
        as_column(value),
        scan=lambda col, window: last(col, ignorenulls=True).over(
            _preceding_window(window)
        ),
        summarize=lambda col, position: max_by(col, when(col.isNotNull(), position)),
        merge=coalesce,
    )


def following(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate for the next row's value. Nullable values must be wrapped in a struct."""
    return RunningAggregate(
        as_column(value),
        scan=lambda col, window: lead(col).over(window),
        summarize=min_by,
        merge=coalesce,
    )


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate for the maximum value before the current row."""
    return RunningAggregate(
        as_column(value),
        scan=lambda col, window: F.max(col).over(_preceding_window(window)),
        summarize=lambda col, _: F.max(col),
        merge=greatest,
    )


def count_before() -> RunningAggregate:
    """Build an aggregate that counts the preceding rows with the same key."""
    return _row_count(
        lambda counts, window: F.sum(counts).over(_preceding_window(window))
    )


def count_after() -> RunningAggregate:
    """Build an aggregate that counts the following rows with the same key."""

    # Spark would recompute a frame of following rows for every row, so subtract from the total.
    def scan(counts: Column, window: WindowSpec) -> Column:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(counts).over(full_window) - F.sum(counts).over(running_window)

    return _row_count(scan)


def _row_count(scan: Callable[[Column, WindowSpec], Column]) -> RunningAggregate:
    return RunningAggregate(
        lit(1),
        scan,
        summarize=lambda counts, _: F.sum(counts),
        merge=lambda in_range, carry_over: zeroifnull(in_range)
        + zeroifnull(carry_over),
    )


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Timeline:
    """Rows sorted by `order` within each `key`, with any `hot` keys split separately into ranges.

    Non-hot keys (`ordinary`) are shuffled and sorted only once, however many steps are chained.
    """

    key: str
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        keep_highest: str | None = None,
        sample_from: DataFrame | None = None,
    ) -> Self:
        """Build a timeline, splitting keys that exceed one task's share of the rows into ranges.

        The first column of `order` must be a non-null number or timestamp.
        If `keep_highest` is set, rows tied on `order` are deduplicated, keeping its highest value.
        If `df` is expensive to compute, pass its stored source table as `sample_from`.
        """
        sample_source = df if sample_from is None else sample_from
        hot_keys, bounds = _find_hot_keys(sample_source, key, order[0])
        hot_df = None
        if hot_keys:
            is_hot = F.col(key).isin(hot_keys)
            df, hot_df = df.where(~is_hot | isnull(key)), df.where(is_hot)
            if keep_highest:
                # Range bounds cannot split tied rows, so deduplicate them map-side first.
                hot_df = first_per_key(hot_df, [key, *order], [desc(keep_highest)])
            hot_df = with_range_number(hot_df, order[0], bounds, RANGE_COLUMN)
        if keep_highest:
            window = Window.partitionBy(key).orderBy(*order, keep_highest)
            df = df.withColumn("_next", lead(struct(*order)).over(window))
            df = df.where(~F.col("_next").eqNullSafe(struct(*order))).drop("_next")
        return cls(key, order, df, hot_df)

    def scan(self, **aggregates: RunningAggregate) -> Self:
        """Add one column per running aggregate."""
        no_carry_over = dict.fromkeys(aggregates, lit(None))
        non_hot_df = self.ordinary.withColumns(
            self._results(aggregates, [self.key], no_carry_over)
        )
        if self.hot is None:
            return replace(self, ordinary=non_hot_df)

        hot_df = materialize(self.hot)
        range_keys = [self.key, RANGE_COLUMN]
        carry_over = {name: F.col("_carried")[name] for name in aggregates}
        hot_df = (
            hot_df.repartition(get_shuffle_partitions(hot_df), *range_keys)
            .join(self._carried(hot_df, aggregates), range_keys)
            .withColumns(self._results(aggregates, range_keys, carry_over))
            .drop("_carried")
        )
        return replace(self, ordinary=non_hot_df, hot=hot_df)

    def where(self, condition: Column) -> Self:
        """Filter rows by `condition`; later scans see only the remaining rows."""
        return self.transform(lambda df: df.where(condition))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a per-key transformation while non-hot rows are still partitioned by key."""
        hot_df = None if self.hot is None else func(self.hot)
        return replace(self, ordinary=func(self.ordinary), hot=hot_df)

    def rows(self) -> DataFrame:
        """Return the union of the hot and non-hot rows."""
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop(RANGE_COLUMN))

    def _results(
        self,
        aggregates: dict[str, RunningAggregate],
        keys: list[str],
        carry_over: dict[str, Column],
    ) -> dict[str, Column]:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return {
            name: agg.merge(agg.scan(agg.value, window), carry_over[name])
            for name, agg in aggregates.items()
        }

    def _carried(
        self, hot_df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute, for each range of a hot key, aggregates over the ranges before or after it."""
        summaries = [
            agg.summarize(agg.value, struct(*self.order)).alias(name)
            for name, agg in aggregates.items()
        ]
        range_window = Window.partitionBy(self.key).orderBy(RANGE_COLUMN)
        carry_over_cols = [
            agg.scan(F.col(name), range_window).alias(name)
            for name, agg in aggregates.items()
        ]
        return (
            hot_df.groupBy(self.key, RANGE_COLUMN)
            .agg(*summaries)
            .select(self.key, RANGE_COLUMN, struct(*carry_over_cols).alias("_carried"))
        )


def _find_hot_keys(df: DataFrame, key: str, position: str) -> tuple[list, list[float]]:
    """Return keys that exceed one task's share of rows, and range bounds for their positions."""
    sample = sample_for_ranges(df.select(key, F.col(position).cast("double")))
    num_tasks = get_shuffle_partitions(df)
    threshold = max(len(sample) / num_tasks, SAMPLES_PER_RANGE)
    counts = Counter(k for k, _ in sample if k is not None)
    hot = {k for k, count in counts.items() if count > threshold}
    return sorted(hot), compute_range_bounds(
        (pos for k, pos in sample if k in hot), num_tasks
    )
