"""Bucketing an ordered column into ranges that each fit in one task.

Range bounds come from a fixed-size sample. They only affect partitioning, so a poor
sample can slow a job down but never change its result.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

# Use several ranges per task so that hash partitioning them still distributes rows evenly.
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 32
# Cap the sample at about a million values, as Spark's own range partitioning does.
MAX_SAMPLE = 1 << 20


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions, used as the target task count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sample_for_ranges(df: DataFrame) -> list[Row]:
    """Collect a uniform sample sized by the task count rather than the data volume."""
    sample_size = min(
        get_shuffle_partitions(df) * RANGES_PER_TASK * SAMPLES_PER_RANGE, MAX_SAMPLE
    )
    return df.sample(
        fraction=min(1.0, sample_size / max(df.count(), 1)), seed=0
    ).collect()


def compute_range_bounds(sample: Iterable[float | None], num_tasks: int) -> list[float]:
    """Return ascending bounds that split the sample evenly into ranges for `num_tasks` tasks."""
    values = sorted(
        value for value in sample if value is not None and math.isfinite(value)
    )
    step = max(1, len(values) // (num_tasks * RANGES_PER_TASK))
    return sorted(set(values[step::step]))


def with_range_number(
    df: DataFrame, column: str, bounds: Sequence[float], name: str
) -> DataFrame:
    """Add the index of the range that `column` falls in; it is non-decreasing in `column`."""
    if not bounds:
        return df.withColumn(name, lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf],
        inputCol="_point",
        outputCol=name,
        handleInvalid="keep",
    )
    # Adding zero normalizes -0.0 to 0.0, so equal values always fall in the same range.
    input_df = df.withColumn("_point", col(column).cast("double") + 0.0)
    return (
        bucketizer.transform(input_df)
        .withColumn(name, col(name).cast("int"))
        .drop("_point")
    )
