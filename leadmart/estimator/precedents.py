"""Nearest-neighbor search for settlements comparable to an open case."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, isnull, when

from leadmart.estimator.features import STANDARD_NUMERICS, filter_cases_with_values
from leadmart.operators.joins import join_dimension
from leadmart.operators.lineage import scratch_table
from leadmart.operators.ranges import get_shuffle_partitions
from leadmart.operators.ranking import first_per_key, top_n_per_key
from leadmart.sources.schemas import MAIN_FLAGS

NUM_COMPARABLES = 5

_VEHICLE_COLUMNS = ("make", "model")
_PROFILE_COLUMNS = (*_VEHICLE_COLUMNS, *STANDARD_NUMERICS)
_COMPARABLE_ALIASES = {name: f"their_{name}" for name in STANDARD_NUMERICS}


def comparable_settlements(
    open_cases: DataFrame, settlements: DataFrame, k: int = NUM_COMPARABLES
) -> DataFrame:
    """Return the `k` nearest settlements of the same make and model for each open case.

    `distance` is the model year difference plus the number of main defect flags that differ. Ties
    are broken by latest `settled_on`, then lowest `row_id`. Cases with a missing feature are
    dropped, and settlements are deduplicated by non-null `case_id`, keeping the first row.

    Cases with the same feature values (profile) have the same matches, so only the distinct
    profiles of each vehicle are compared. Their cardinality stays bounded as the data grows, and
    each settlement profile contributes at most its top `k` rows. Only candidates close enough to
    rank in the top `k` are sorted.
    """
    cases = open_cases.dropna(subset=_PROFILE_COLUMNS).select(
        "case_id", *_PROFILE_COLUMNS
    )

    fallback_key = when(isnull("case_id"), col("row_id"))
    settled = filter_cases_with_values(settlements, _PROFILE_COLUMNS).withColumn(
        "unnumbered_row", fallback_key
    )
    settled = first_per_key(settled, ["case_id", "unnumbered_row"], [col("row_id")])
    settled = settled.select(*_PROFILE_COLUMNS, "row_id", "settled_on", "amount")
    latest_first = [desc_nulls_last("settled_on"), col("row_id")]
    comparables = scratch_table(
        top_n_per_key(settled, _PROFILE_COLUMNS, latest_first, k, "place")
        .withColumn("alike", count("*").over(Window.partitionBy(*_PROFILE_COLUMNS)))
        .withColumnsRenamed(_COMPARABLE_ALIASES)
    )

    # Profiles are small but expensive to process, so size-based partitioning would use one task.
    profiles = cases.select(*_PROFILE_COLUMNS).distinct()
    profiles = profiles.repartition(
        get_shuffle_partitions(cases), *_VEHICLE_COLUMNS, "model_year"
    )
    candidates = (
        join_dimension(
            _with_search_radius(profiles, comparables, k),
            comparables,
            _VEHICLE_COLUMNS,
            "inner",
        )
        .withColumn("distance", _distance())
        .where(col("distance") <= col("reach"))
    )
    nearest_first = [col("distance"), *latest_first]
    nearest = top_n_per_key(
        candidates, _PROFILE_COLUMNS, nearest_first, k, "match_rank"
    )
    output_cols = ["match_rank", "row_id", "settled_on", "amount", "distance"]
    matches = scratch_table(nearest.select(*_PROFILE_COLUMNS, *output_cols))
    return join_dimension(cases, matches, _PROFILE_COLUMNS, "inner").select(
        "case_id", *output_cols
    )


def _with_search_radius(
    profiles: DataFrame, comparables: DataFrame, k: int
) -> DataFrame:
    """Add `reach`, the smallest radius containing `k` comparables, or all if there are fewer.

    Each settlement profile is joined as one row, weighted by its row count `alike`. Joined pairs
    are aggregated by distance map-side, so a task holds a few counts per profile, not the pairs.
    """
    settled_profiles = comparables.where(col("place") == 1)
    counts_by_distance = (
        join_dimension(profiles, settled_profiles, _VEHICLE_COLUMNS, "inner")
        .groupBy(*_PROFILE_COLUMNS, _distance().alias("distance"))
        .agg(F.sum("alike").alias("found"))
    )
    window = Window.partitionBy(*_PROFILE_COLUMNS).orderBy("distance")
    return (
        counts_by_distance.withColumn(
            "nearer", F.sum("found").over(window) - col("found")
        )
        .where(col("nearer") < k)
        .groupBy(*_PROFILE_COLUMNS)
        .agg(F.max("distance").alias("reach"))
    )


def _distance() -> Column:
    year_diff = F.abs(
        col("model_year").cast("bigint") - col(_COMPARABLE_ALIASES["model_year"])
    )
    return year_diff + sum(
        (col(flag) != col(_COMPARABLE_ALIASES[flag])).cast("int") for flag in MAIN_FLAGS
    )
