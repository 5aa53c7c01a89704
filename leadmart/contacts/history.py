"""Point-in-time snapshots and change history built from timestamped contact versions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    isnull,
    lit,
    struct,
)

from leadmart.functions.text import quoted, struct_of
from leadmart.functions.times import hours_between, timestamp_literal, to_micros
from leadmart.ingest.columns import get_text_columns
from leadmart.operators.as_of import join_as_of
from leadmart.operators.ranking import first_per_key
from leadmart.operators.timeline import (
    Timeline,
    following,
    previous,
    count_after,
    count_before,
)

SNAPSHOT_COLUMNS = (
    "hs_lead_status",
    "lifecyclestage",
    "crm_owner_id",
    "crm_team_id",
    "utm_campaign",
)
PERIOD_COLUMNS = ("hs_lead_status", "lifecyclestage", "crm_owner_id")
OPENING_COLUMNS = ("crm_owner_id", "crm_team_id", "utm_campaign", "hs_lead_status")


def filter_timestamped_versions(raw: DataFrame) -> DataFrame:
    """Keep the versions where both `createdat` and `updatedat` are non-null."""
    return raw.where(col("createdat").isNotNull() & col("updatedat").isNotNull())


def deduplicate_versions(raw: DataFrame) -> DataFrame:
    """Return the last-loaded row per contact and update time, among those with both timestamps."""
    return first_per_key(
        filter_timestamped_versions(raw), ["id", "updatedat"], [desc("load_seq")]
    )


def build_state_timeline(raw: DataFrame, state: Column) -> Timeline:
    """Build a per-contact timeline of the `state` struct, deduplicated and ordered by update time."""
    versions = filter_timestamped_versions(raw).select(
        "id", "updatedat", "load_seq", state.alias("state")
    )
    return Timeline.of(
        versions, "id", ["updatedat"], keep_highest="load_seq", sample_from=raw
    )


def contacts_as_of(
    raw: DataFrame,
    instants: Sequence[datetime],
    columns: Sequence[str] = SNAPSHOT_COLUMNS,
) -> DataFrame:
    """Return a snapshot of every contact just before each instant, and whether it changed later.

    The log is scanned once regardless of the number of instants. They split time into intervals,
    and only a contact's last version in each interval can appear in a snapshot.
    """
    cutoffs = [
        timestamp_literal(instant) for instant in sorted(set(instants), key=to_micros)
    ]
    interval_index = sum((col("updatedat") >= cutoff).cast("int") for cutoff in cutoffs)
    latest_per_interval = first_per_key(
        filter_timestamped_versions(raw).withColumn("era", interval_index),
        ["id", "era"],
        [desc("updatedat"), desc("load_seq")],
    )
    replaced_at = F.lead("updatedat").over(Window.partitionBy("id").orderBy("era"))
    as_of = col("as_of")
    changed_later = col("replaced_at").isNotNull()
    return (
        latest_per_interval.withColumn("replaced_at", replaced_at)
        .withColumn("as_of", explode(array(*cutoffs)))
        .where(
            (col("updatedat") < as_of)
            & (~changed_later | (as_of <= col("replaced_at")))
        )
        .withColumn("changed_later", changed_later)
        .select("as_of", "id", "createdat", "updatedat", *columns, "changed_later")
    )


def get_property_changes(raw: DataFrame) -> DataFrame:
    """Return one row for each text property that changed between consecutive versions.

    Strings are compared exactly, and setting or clearing a value counts as a change. Every text
    column in the log is included, under its full property name.
    """
    columns = get_text_columns(raw.schema)
    values = array(*(col(quoted(column)) for column in columns.values()))
    comparisons = arrays_zip(
        lit(list(columns)).alias("property_name"),
        col("before.values").alias("old_value"),
        col("state.values").alias("new_value"),
    )
    return (
        build_state_timeline(raw, struct_of(at="updatedat", values=values))
        .scan(before=previous("state"))
        .rows()
        .select("id", "updatedat", "before.at", inline(comparisons))
        .where("NOT old_value <=> new_value")
        .selectExpr(
            "id",
            "updatedat AS changed_at",
            "property_name",
            "old_value",
            "new_value",
            "at AS previous_at",
        )
    )


def build_status_periods(
    raw: DataFrame, tracked_columns: Sequence[str] = PERIOD_COLUMNS
) -> DataFrame:
    """Build SCD Type 2 periods for each contact's tracked columns, without gaps or overlaps.

    Reverting to earlier values starts a new period. The current period has a null `valid_to`.
    """
    periods = (
        build_state_timeline(raw, struct(*tracked_columns))
        .scan(before=previous("state"), remaining=count_after())
        .where(~col("state").eqNullSafe(col("before")))
        .scan(earlier=count_before(), next=following(struct("updatedat", "remaining")))
        .rows()
    )
    return periods.select(
        "id",
        col("updatedat").alias("valid_from"),
        col("next.updatedat").alias("valid_to"),
        (col("earlier") + 1).cast("int").alias("period_no"),
        "state.*",
        (col("remaining") - coalesce("next.remaining", lit(-1))).alias("versions"),
        isnull("next").alias("is_current"),
    )


def summarize_transitions(raw: DataFrame, column: str, label: str) -> DataFrame:
    """Count transitions between a column's values, with the mean hours spent in the prior state.

    The values are returned as `from_<label>` and `to_<label>`. Null counts as a distinct value.
    """
    from_column = f"from_{label}"
    to_column = f"to_{label}"
    transitions = (
        build_state_timeline(raw, struct(column))
        .scan(before=previous("state"))
        .where(~col("state").eqNullSafe(col("before")))
        .scan(stayed_since=previous("updatedat"))
        .rows()
        .where(col("before").isNotNull())
        .groupBy(
            col("before")[column].alias(from_column),
            col("state")[column].alias(to_column),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("id").alias("contacts"),
            avg(hours_between("stayed_since", "updatedat")).alias("avg_hours"),
        )
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy(from_column))
    return transitions.select(
        from_column,
        to_column,
        "moves",
        "contacts",
        share.alias("move_share"),
        "avg_hours",
    )


def join_lead_at_case_opening(
    cases: DataFrame, raw: DataFrame, columns: Sequence[str] = OPENING_COLUMNS
) -> DataFrame:
    """Join each case to its contact's values as of `opened_at`, keeping unmatched cases."""
    openings = cases.selectExpr("case_id", "contact_id AS id", "opened_at AS updatedat")
    lead = struct(col("updatedat").alias("version_at"), *columns)
    versions = filter_timestamped_versions(raw).select(
        "id", "updatedat", "load_seq", lead.alias("lead")
    )
    return join_as_of(
        openings, versions, "id", "updatedat", "lead", "load_seq"
    ).selectExpr("case_id", "id AS contact_id", "updatedat AS opened_at", "lead.*")
