"""Fixed-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, isnotnull, when, xxhash64

from leadmart.functions.text import ColumnOrName

# 2^14 registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first, because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _LOG2_REGISTERS)
