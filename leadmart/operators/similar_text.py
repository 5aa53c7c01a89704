"""Exact edit-distance joins that avoid a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    flatten,
    floor,
    levenshtein,
    lit,
    overlay,
    right,
    sequence,
    transform,
)

from leadmart.operators.sizing import fits_broadcast

# Number of trailing characters used to build the blocking keys that select candidate names.
_SUFFIX_LENGTH = 10


def join_similar(
    texts: DataFrame, text: str, names: DataFrame, name: str, max_distance: int
) -> DataFrame:
    """Join rows whose `text` and `name` are within `max_distance` edits, adding `edit_distance`.

    Each text is split into `max_distance + 1` segments, so at least one must appear unedited in a
    matching name at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    An equi-join on the segments finds all candidates, and the distance is computed only for those.
    A pair appears once per shared segment, so rank or deduplicate the result.
    """
    num_segments = max_distance + 1
    probes = texts.withColumns(
        {
            "_length": F.length(text),
            "_piece_no": explode(lit(list(range(num_segments)))),
        }
    ).withColumn("_piece", _piece(text, num_segments, shift=lit(0)))

    alignments = _segment_alignments(max_distance)
    alignments_sql = ", ".join(
        f"struct({length_diff} AS _growth, {segment_idx} AS _piece_no, {shift} AS _shift)"
        for length_diff, segment_idx, shift in alignments
    )
    index = (
        names.selectExpr("*", f"inline(array({alignments_sql}))")
        .withColumn("_length", F.length(name) - col("_growth"))
        .withColumn("_piece", _piece(name, num_segments, shift=col("_shift")))
    )
    index = index.hint(
        "broadcast" if fits_broadcast(names, len(alignments)) else "merge"
    )
    return (
        probes.join(index, ["_length", "_piece_no", "_piece"])
        .withColumn("edit_distance", levenshtein(text, name, max_distance))
        .where(col("edit_distance") >= 0)
        .select(*texts.columns, *names.columns, "edit_distance")
    )


def join_similar_endings(
    texts: DataFrame, text: str, names: DataFrame, name: str, max_distance: int
) -> DataFrame:
    """Return the same pairs as `join_similar`, for two large inputs with many common prefixes.

    `join_similar` would compare all rows that share a first segment, such as vehicles of one make.
    Here, rows are candidates only if their suffixes match after deleting up to `max_distance`
    characters from each, which holds for every true match (Bocek, Hunt and Stiller, "Fast
    similarity search in large dictionaries", 2007). A pair appears once per shared variant.
    """
    probes = texts.withColumn(
        "_key", explode(_suffix_deletion_variants(text, max_distance))
    )
    index = names.withColumn(
        "_key", explode(_suffix_deletion_variants(name, max_distance))
    )
    return (
        probes.join(index.hint("merge"), "_key")
        .withColumn("edit_distance", levenshtein(text, name, max_distance))
        .where(col("edit_distance") >= 0)
        .select(*texts.columns, *names.columns, "edit_distance")
    )


def _suffix_deletion_variants(column: str, max_deletions: int) -> Column:
    def generate_deletions(suffix: Column) -> Column:
        positions = sequence(lit(1), F.length(suffix) + 1)
        return transform(positions, lambda pos: overlay(suffix, lit(""), pos, 1))

    variants = array(right(column, lit(_SUFFIX_LENGTH)))
    for _ in range(max_deletions):
        variants = array_distinct(flatten(transform(variants, generate_deletions)))
    return variants


def _segment_alignments(max_distance: int) -> list[tuple[int, int, int]]:
    """List the possible (length difference, segment index, shift) of a name relative to a text.

    At least one unedited segment has, on each side, no more edits than segments on that side.
    """
    return [
        (length_diff, segment_idx, shift)
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_idx in range(max_distance + 1)
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(length_diff - shift) <= max_distance - segment_idx
    ]


def _piece(column: str, num_segments: int, shift: Column) -> Column:
    """Extract segment `_piece_no` of `column`, assuming length `_length`, offset by `shift`."""
    length = col("_length")
    segment_idx = col("_piece_no")
    start = floor(length * segment_idx / num_segments).cast("int")
    end = floor(length * (segment_idx + 1) / num_segments).cast("int")
    return col(column).substr(start + shift + 1, end - start)
