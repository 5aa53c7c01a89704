"""Apply the manually maintained lookup table and suggest fuzzy matches for unmatched entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, struct

from leadmart.functions.text import normalize_text
from leadmart.operators.joins import join_dimension
from leadmart.operators.lineage import materialize
from leadmart.operators.ranking import first_per_key
from leadmart.operators.similar_text import join_similar

MAX_SUGGESTION_DISTANCE = 3


def deduplicate_lookup(vehicle_lookup: DataFrame) -> DataFrame:
    """Deduplicate the lookup by lowercased, trimmed `entry`, keeping the lowest `line_no`.

    Rows with a blank entry or a null make or model are ignored.
    """
    entry = normalize_text("original_entry").alias("entry")
    lookup = vehicle_lookup.select(entry, "line_no", "make", "model")
    return first_per_key(
        lookup.dropna().where(col("entry") != ""), ["entry"], [col("line_no")]
    )


def standardize_vehicles(cases: DataFrame, vehicle_lookup: DataFrame) -> DataFrame:
    """Replace each case's make and model with the lookup values for its `vehicle_entry`.

    Unmatched cases keep their original values. `matched` flags cases found in the lookup, and
    `changed` flags those whose make or model was modified.
    """
    lookup = deduplicate_lookup(vehicle_lookup).select(
        col("entry").alias("_entry"), struct("make", "model").alias("_standard")
    )
    original = struct("make", "model")
    vehicle = coalesce("_standard", original)
    return (
        join_dimension(
            cases.withColumn("_entry", normalize_text("vehicle_entry")),
            lookup,
            ["_entry"],
        )
        .withColumns(
            {"matched": isnotnull("_standard"), "changed": vehicle != original}
        )
        .withColumns({"make": vehicle["make"], "model": vehicle["model"]})
        .drop("_entry", "_standard")
    )


def suggest_entries(
    cases: DataFrame,
    vehicle_lookup: DataFrame,
    max_distance: int = MAX_SUGGESTION_DISTANCE,
) -> DataFrame:
    """Return each unmatched entry with its case count and the closest lookup entry.

    The suggestion is null if no entry is within `max_distance` edits. Ties go to the lowest
    `line_no`.
    """
    lookup = deduplicate_lookup(vehicle_lookup)
    entries = cases.groupBy(normalize_text("vehicle_entry").alias("entry")).agg(
        count("*").alias("cases")
    )
    unmatched = materialize(
        join_dimension(
            entries.where(col("entry") != ""), lookup, ["entry"], "left_anti"
        )
    )
    candidates = join_similar(
        unmatched.select("entry"),
        "entry",
        lookup.withColumnRenamed("entry", "suggested_entry"),
        "suggested_entry",
        max_distance,
    )
    best_matches = first_per_key(
        candidates, ["entry"], [col("edit_distance"), col("line_no")]
    )
    return unmatched.join(best_matches, "entry", "left").select(
        "entry", "cases", "suggested_entry", "edit_distance", "make", "model"
    )
