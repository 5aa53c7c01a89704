"""Exact quantiles without shuffling all of a group's values to one task.

A quantile is the smallest value with at least the given percentage of its group's values
at or below it, so results are never interpolated.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from leadmart.operators.joins import join_dimension
from leadmart.operators.lineage import scratch_table
from leadmart.operators.ranges import (
    compute_range_bounds,
    sample_for_ranges,
    get_shuffle_partitions,
    with_range_number,
)


def quantile_columns(
    value_col: str, cumulative_count: Column, total: Column, percents: Mapping[str, int]
) -> list[Column]:
    """Build aggregate expressions that compute the named quantiles from a cumulative histogram."""
    return [
        F.min(when(cumulative_count * 100 >= total * percent, col(value_col))).alias(
            name
        )
        for name, percent in percents.items()
    ]


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return each group's keys, `count`, `mean` and one quantile column per entry of `percents`.

    Values are bucketed into ranges. Per-range counts identify the range containing each quantile,
    and only rows in those ranges are shuffled. Null keys are grouped like any other; null values
    are ignored. `df` is read several times, so it should be cheap to compute.
    """
    group_key = struct(lit(0).alias("_all"), *keys)
    df = df.where(col(value_col).isNotNull()).select(
        group_key.alias("_group"), value_col
    )
    sample = sample_for_ranges(df.select(col(value_col).cast("double")))
    bounds = compute_range_bounds(
        (value for (value,) in sample), get_shuffle_partitions(df)
    )
    df = with_range_number(df, value_col, bounds, "_range")

    quantile_ranges = scratch_table(_find_quantile_ranges(df, value_col, percents))
    running_count = F.sum("_rows").over(
        Window.partitionBy("_group", "_range").orderBy(value_col)
    )
    return (
        join_dimension(df, quantile_ranges, ["_group", "_range"], "inner")
        .groupBy(*quantile_ranges.columns, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_at_or_below", col("_below") + running_count)
        .groupBy("_group")
        .agg(
            F.max("count").alias("count"),
            F.max("mean").alias("mean"),
            *quantile_columns(value_col, col("_at_or_below"), col("count"), percents),
        )
        .select(*(f"_group.{key}" for key in keys), "count", "mean", *percents)
    )


def _find_quantile_ranges(
    df: DataFrame, value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return ranges containing a quantile, with the preceding row count and group statistics."""
    window = Window.partitionBy("_group")
    offset = col("_below")
    size = col("_size")
    total = col("count")
    contains_quantile = (
        (offset * 100 < total * percent) & ((offset + size) * 100 >= total * percent)
        for percent in percents.values()
    )
    return (
        df.groupBy("_group", "_range")
        .agg(
            count("*").alias("_size"),
            F.sum(col(value_col).cast("double")).alias("_sum"),
        )
        .withColumns(
            {
                "_below": F.sum(size).over(window.orderBy("_range")) - size,
                "count": F.sum(size).over(window),
                "mean": F.sum("_sum").over(window) / F.sum(size).over(window),
            }
        )
        .where(reduce(or_, contains_quantile))
        .select("_group", "_range", "_below", "count", "mean")
    )
