"""Joins between a large, possibly skewed DataFrame and one with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from leadmart.operators.sizing import fits_broadcast


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension, handling skewed join keys.

    A dimension within the size threshold is broadcast to avoid shuffling the facts.
    A larger one is shuffled, and adaptive query execution (AQE) splits the skewed partitions.
    AQE only does so when both sides come directly from the join's own shuffle, which is not the
    case if the dimension was just aggregated by the join key. Adding the key's hash to the join
    keys forces a dedicated shuffle.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(on), how)
    facts, dimension = (
        df.withColumn("_route", xxhash64(*on)) for df in (facts, dimension)
    )
    return facts.join(dimension, ["_route", *on], how).drop("_route")


def flag_key_exists(
    facts: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column for whether the key exists in `lookup`, without duplicating facts."""
    keys = lookup.select(key).distinct().withColumn(flag_col, lit(True))
    return join_dimension(facts, keys, [key]).withColumn(
        flag_col, col(flag_col).isNotNull()
    )
