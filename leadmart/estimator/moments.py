"""Sufficient statistics (moments) for an exact least-squares fit.

They are computed in one pass with map-side aggregation, so only a few rows per vehicle and task
are shuffled, regardless of skew across makes. Moments are additive, which is how folds are
merged and how a stream is updated incrementally with new cases.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from leadmart.estimator.solver import ORIGINS
from leadmart.operators.sizing import collect_at_most

MAX_VEHICLES = 1_000_000


def compute_moments(
    cases: DataFrame,
    numeric_cols: Sequence[str],
    by: Sequence[str] = (),
    weight: Column | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate cases into rows of `make`, `model`, `term` and `sums` for each `by` group.

    `sums` is the sum of the vector (1, numeric columns, amount) scaled by a factor and `weight`.
    For term 0 the factor is 1, with one row per make and model. For term i it is the i-th numeric
    column, with one row across all vehicles. Zero factors are skipped, as most flags are 0.
    `extra` aggregates are computed in the same pass; the term 0 rows cover each case exactly once.
    """
    exprs = [
        "1D",
        *(f"double({name}) - {ORIGINS.get(name, 0)}" for name in numeric_cols),
        "amount",
    ]
    aliases = [f"x{index}" for index in range(len(exprs))]
    sums = ", ".join(f"sum(weighted * {alias})" for alias in aliases)
    is_vehicle_row = col("term") == 0
    return (
        cases.selectExpr(
            "*", *(f"{expr} AS x{index}" for index, expr in enumerate(exprs))
        )
        .selectExpr(
            "*", f"posexplode(array({', '.join(aliases[:-1])})) AS (term, factor)"
        )
        .where(col("factor") != 0)
        .withColumn("weighted", col("factor") * (1 if weight is None else weight))
        .groupBy(
            *by,
            when(is_vehicle_row, col("make")).alias("make"),
            when(is_vehicle_row, col("model")).alias("model"),
            "term",
        )
        .agg(F.expr(f"array({sums})").alias("sums"), *extra)
    )


def merge_moments(
    left: DataFrame, right: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    """Merge the moments of two sets of cases by summing them element-wise."""
    sums = (F.sum(col("sums")[index]) for index in range(len(numeric_cols) + 2))
    combined = left.unionByName(right)
    return combined.groupBy("make", "model", "term").agg(array(*sums).alias("sums"))


def collect_moments(moments: DataFrame) -> list[Row]:
    """Collect moments to the driver for the solver. There is roughly one row per coefficient."""
    return collect_at_most(
        moments, MAX_VEHICLES, "vehicles to fit; standardize them first"
    )
