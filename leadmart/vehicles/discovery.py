"""Discover vehicles that are not in the lookup table under any spelling.

Free-text entries are normalized to an alphanumeric match key (`core`), with inferred years and
notes removed. Candidate names come from the make and model columns, or are parsed from the text as
a fallback. Candidates that are likely typos of a better-supported vehicle are dropped, and each
key is fuzzy-matched to the nearest known or new vehicle. Entries that match a new vehicle become
proposed lookup rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    max_by,
    min_by,
    nullif,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from leadmart.functions.text import ColumnOrName, normalize_text, is_filled, struct_of
from leadmart.operators.joins import join_dimension
from leadmart.operators.lineage import materialize
from leadmart.operators.ranking import first_per_key
from leadmart.operators.similar_text import join_similar_endings
from leadmart.vehicles.lookup_table import deduplicate_lookup

# A transposition counts as two edits.
MAX_TYPO_DISTANCE = 2
# A name is confirmed, even if it resembles another, when its free text and its make and model
# columns agree in this many cases.
MIN_CONFIRMING_CASES = 3
# Text that appears in this many cases yields a candidate name even if its make is unknown.
MIN_FREQUENT_CASES = 10

_YEAR_PATTERN = r"(?<![\p{L}\p{N}])(?:19|20)\d\d(?![\p{L}\p{N}])"
_DASH_PATTERN = r"\s+-\s"
_MIN_CHARS_PER_EDIT = 5


def discover_vehicles(cases: DataFrame, vehicle_lookup: DataFrame) -> DataFrame:
    """Propose one lookup row per spelling of each vehicle missing from the lookup.

    Each row has `original_entry`, `make`, `model`, its case count (`cases`), the total across all
    spellings (`vehicle_cases`), and the `edit_distance` from its match key to the vehicle's name.
    """
    lookup = materialize(deduplicate_lookup(vehicle_lookup))
    mentions = materialize(_count_vehicle_mentions(cases, lookup))
    entry_keys = array(
        _normalize_text("entry"),
        _normalize_text(regexp_replace("entry", _YEAR_PATTERN, "")),
    )
    known_names = _names(lookup, entry_keys).withColumn("is_new", lit(False))
    new_vehicles = materialize(
        _drop_misspelt(_propose_vehicle_names(mentions), known_names)
    )
    all_names = known_names.unionByName(
        _names(new_vehicles, array("core")).withColumn("is_new", lit(True))
    )

    unmatched = join_dimension(mentions, lookup, ["entry"], "left_anti")
    new_entries = materialize(
        join_dimension(
            unmatched,
            _match_nearest_vehicles(unmatched, all_names).where(col("is_new")),
            ["core"],
            "inner",
        )
        .groupBy(col("entry").alias("original_entry"), "make", "model", "edit_distance")
        .agg(F.sum("cases").alias("cases"))
    )
    totals = new_entries.groupBy("make", "model").agg(
        F.sum("cases").alias("vehicle_cases")
    )
    return join_dimension(new_entries, totals, ["make", "model"]).select(
        "original_entry", "make", "model", "cases", "vehicle_cases", "edit_distance"
    )


def _extract_vehicle_texts(cases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count cases per entry, make and model, and extract the vehicle `text` and its key, `core`.

    A dash may start a note or be part of the name, and four digits may be a year or a model. The
    candidates are therefore the full entry and its prefix before each dash, with and without years.
    Prefer a fuzzy match to the make and model columns, then an exact match to any vehicle name,
    then the longest recurring candidate without a year, and finally the shortest.
    """
    entry_columns = ["vehicle_entry", "make", "model"]
    parts = split("vehicle_entry", _DASH_PATTERN)
    prefixes = transform(parts, lambda _, i: array_join(F.slice(parts, 1, i + 1), " "))
    year_patterns = (rf"\A\s*{_YEAR_PATTERN}", rf"{_YEAR_PATTERN}\W*\z", _YEAR_PATTERN)
    variants = array(
        "text", *(regexp_replace("text", pattern, "") for pattern in year_patterns)
    )
    candidates = materialize(
        cases.groupBy(*entry_columns)
        .agg(count("*").alias("cases"))
        .withColumn(
            "is_typed",
            is_filled(_normalize_text("make")) & is_filled(_normalize_text("model")),
        )
        .select("*", posexplode(prefixes).alias("dashes", "text"))
        .withColumn("text", explode(array_distinct(variants)))
        .withColumn("core", _normalize_text("text"))
        .where(col("core") != "")
    )

    full_name = _normalize_text(concat("make", "model"))
    vehicles = lookup.unionByName(
        candidates.where("is_typed"), allowMissingColumns=True
    )
    key_stats = (
        candidates.select("core", "cases")
        .unionByName(vehicles.select(full_name.alias("core")), allowMissingColumns=True)
        .groupBy("core")
        .agg(
            bool_or(isnull("cases")).alias("is_name"),
            (F.sum("cases") >= MIN_CONFIRMING_CASES).alias("recurs"),
        )
    )
    distances = (
        levenshtein("core", name, MAX_TYPO_DISTANCE)
        for name in (full_name, _normalize_text("model"))
    )
    min_distance = when(
        col("is_typed"), least(*(nullif(d, lit(-1)) for d in distances))
    )
    order_by = [
        min_distance.asc_nulls_last(),
        desc("is_name"),
        col("text").rlike(_YEAR_PATTERN),
        when(col("recurs"), col("dashes")).desc_nulls_last(),
        *map(col, ["dashes", "text"]),
    ]
    return first_per_key(
        join_dimension(candidates, key_stats, ["core"]), entry_columns, order_by
    )


def _count_vehicle_mentions(cases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count cases per `entry` and inferred vehicle name (`named`), with a match key for each.

    The name comes from the make and model columns. If either is empty, it is parsed from text
    that starts with a known make, which may span several words. Failing that, frequent text is
    split into make and model after its first word. Known makes use the lookup's spelling.
    """
    entries = materialize(_extract_vehicle_texts(cases, lookup))
    frequency = entries.groupBy("core").agg(
        (F.sum("cases") >= MIN_FREQUENT_CASES).alias("is_frequent")
    )
    makes = lookup.groupBy(_normalize_text("make").alias("make_core")).agg(
        min_by("make", "line_no").alias("known_make")
    )
    # A make's character count is an upper bound on its word count.
    max_make_words = makes.agg(F.max(length("make_core"))).first()[0] or 1

    def build_candidate(make: Column, model: Column) -> Column:
        return struct(make.alias("make_text"), model.alias("model_text"))

    def split_after(_: Column, index: Column) -> Column:
        make = F.slice("words", 1, index + 1)
        model = F.slice("words", index + 2, size("words"))
        return build_candidate(array_join(make, " "), array_join(model, " "))

    words = F.filter(split("text", r"\s+"), lambda word: _normalize_text(word) != "")
    splits = transform(F.slice("words", 1, max_make_words), split_after)
    entered_name = array(build_candidate(trim("make"), trim("model")))
    exploded_candidates = posexplode(
        when(col("is_typed"), entered_name).otherwise(splits)
    )
    candidates = (
        join_dimension(entries, frequency, ["core"])
        .withColumn("words", words)
        .select("*", exploded_candidates.alias("split_no", "reading"))
        .withColumn("make_core", _normalize_text("reading.make_text"))
    )

    has_make = isnotnull("known_make") | (col("is_frequent") & (col("split_no") == 0))
    is_valid = col("is_typed") | (
        has_make & (_normalize_text("reading.model_text") != "")
    )
    make = coalesce("known_make", "reading.make_text")
    vehicle_name = struct_of(make=make, model="reading.model_text")
    return (
        join_dimension(candidates, makes, ["make_core"])
        .groupBy("vehicle_entry", "make", "model", "core", "cases", "is_typed")
        .agg(max_by(vehicle_name, when(is_valid, col("split_no"))).alias("named"))
        .select(
            normalize_text("vehicle_entry").alias("entry"),
            "core",
            "named",
            _normalize_text(concat("named.make", "named.model")).alias("named_core"),
            "is_typed",
            "cases",
        )
    )


def _propose_vehicle_names(mentions: DataFrame) -> DataFrame:
    """Return candidates whose name and text fuzzy-match and are each other's most common pairing.

    This excludes a misspelled make or a model with a body style appended: its most common text is
    the correct one, and that text is usually paired with the correct name.
    """
    typed_cases = when(col("is_typed"), col("cases")).otherwise(0)
    pair_counts = (
        mentions.where(col("named").isNotNull())
        .groupBy("core", "named_core", "named")
        .agg(F.sum(typed_cases).alias("typed"), F.sum("cases").alias("cases"))
        .groupBy("core", "named_core")
        .agg(
            F.sum("typed").alias("typed"),
            F.sum("cases").alias("cases"),
            F.max(struct("typed", "cases", "named"))["named"].alias("named"),
        )
    )
    is_exact = col("core") == col("named_core")
    order_by = [desc("typed"), desc("cases"), ~is_exact, col("core"), col("named_core")]
    mutual_matches = first_per_key(pair_counts, ["named_core"], order_by).join(
        first_per_key(pair_counts, ["core"], order_by),
        ["core", "named_core"],
        "left_semi",
    )
    return mutual_matches.where(
        _is_fuzzy_match("named_core") | _is_fuzzy_match(_normalize_text("named.model"))
    ).select(
        "named.*",
        "core",
        "named_core",
        "cases",
        (is_exact & (col("typed") >= MIN_CONFIRMING_CASES)).alias("is_confirmed"),
    )


def _drop_misspelt(candidates: DataFrame, known_names: DataFrame) -> DataFrame:
    """Drop candidates that are known vehicles, or typos of a known or more frequent vehicle.

    A confirmed candidate is only treated as a typo if the models match and the difference is in
    the make. For example, "K89" can be a new vehicle even if "K69" is known.
    """
    candidates = materialize(candidates)
    priority = struct("cases", "named_core")
    reference_names = known_names.select(
        "name", col("model").alias("rival_model")
    ).unionByName(
        candidates.select(
            col("named_core").alias("name"),
            col("model").alias("rival_model"),
            priority.alias("rival_standing"),
        ),
        allowMissingColumns=True,
    )
    spellings = candidates.withColumn("spelling", explode(array("core", "named_core")))
    is_outranked = isnull("rival_standing") | (col("rival_standing") > priority)
    is_duplicate = (col("edit_distance") == 0) | (
        _normalize_text("model") == _normalize_text("rival_model")
    )
    rejected = join_similar_endings(
        spellings, "spelling", reference_names, "name", MAX_TYPO_DISTANCE
    ).where(
        is_outranked & (is_duplicate | (~col("is_confirmed") & _is_plausible_typo()))
    )
    return candidates.join(rejected.select("named_core"), "named_core", "left_anti")


def _match_nearest_vehicles(mentions: DataFrame, names: DataFrame) -> DataFrame:
    """Fuzzy-match each key to its nearest vehicle, preferring one with the entered model."""
    match_keys = first_per_key(
        mentions.groupBy(
            "core", _normalize_text("named.model").alias("named_model")
        ).agg(F.sum(when(col("is_typed"), col("cases"))).alias("typed")),
        ["core"],
        [desc("typed"), col("named_model")],
    )
    is_same_model = col("named_model").eqNullSafe(_normalize_text("model"))
    candidates = join_similar_endings(
        match_keys, "core", names, "name", MAX_TYPO_DISTANCE
    )
    order_by = [~is_same_model, *map(col, ["edit_distance", "is_new", "make", "model"])]
    return first_per_key(
        candidates.where(is_same_model | _is_plausible_typo()), ["core"], order_by
    ).select("core", "make", "model", "edit_distance", "is_new")


def _names(vehicles: DataFrame, aliases: Column) -> DataFrame:
    """Explode each vehicle into one row per match key: its full name, model and aliases."""
    canonical_names = array(
        _normalize_text(concat("make", "model")), _normalize_text("model")
    )
    name = explode(array_union(canonical_names, aliases))
    return vehicles.select("make", "model", name.alias("name"))


def _normalize_text(text: ColumnOrName) -> Column:
    return regexp_replace(lower(text), r"[^\p{L}\p{N}]+", "")


def _is_fuzzy_match(name: ColumnOrName) -> Column:
    return levenshtein("core", name, MAX_TYPO_DISTANCE) >= 0


def _is_plausible_typo() -> Column:
    """Check whether the edit distance is small enough, relative to name length, to be a typo."""
    return col("edit_distance") * _MIN_CHARS_PER_EDIT <= length("name")
