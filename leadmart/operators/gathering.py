"""Repartitioning by key, excluding hot keys that would overload a task."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from leadmart.operators.ranges import (
    SAMPLES_PER_RANGE,
    sample_for_ranges,
    get_shuffle_partitions,
)


def partition_non_hot_keys(
    df: DataFrame, key: str, order: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of non-hot keys partitioned by `key`, and the rows of hot keys unshuffled.

    Per-key operations on non-hot keys need no further shuffle. Their rows are sorted by `key` and
    `order` before repartitioning so that repeated values compress well in the shuffle.

    A key is hot if it is null or has more rows than fit in one range. Each task gets only a few
    ranges, so the task count bounds the number of hot keys. They are detected from a sample, which
    only affects where rows are processed. `df` is read more than once, so pass materialized data.
    """
    counts = Counter(
        value for (value,) in sample_for_ranges(df.select(key)) if value is not None
    )
    hot_keys = sorted(
        value for value, count in counts.items() if count > SAMPLES_PER_RANGE
    )
    is_hot = isnull(key) | col(key).isin(hot_keys)
    non_hot_df = df.where(~is_hot).sortWithinPartitions(key, order)
    return non_hot_df.repartition(get_shuffle_partitions(df), key), df.where(is_hot)
