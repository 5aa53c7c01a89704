"""Streaming transformations of contact versions. Late-arriving versions are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from leadmart.contacts.history import filter_timestamped_versions
from leadmart.ingest.pages import MODIFIED_PROPERTY
from leadmart.ingest.slices import SEARCH_LIMIT, SlicePlan
from leadmart.leads.staging import is_retained
from leadmart.sources.tables import Precedence

EARLIEST_RETENTION = Precedence(
    "contact_id", {"converted_at": "asc", "load_seq": "desc"}
)


def filter_retained_versions(versions: DataFrame) -> DataFrame:
    """Return the timestamped versions whose lead status is retained."""
    return (
        filter_timestamped_versions(versions)
        .where(is_retained("hs_lead_status"))
        .selectExpr(
            "id AS contact_id",
            "updatedat AS converted_at",
            "crm_owner_id",
            "crm_team_id",
            "utm_campaign",
            "load_seq",
        )
    )


def count_modifications_by_slice(
    versions: DataFrame, row_limit: int = SEARCH_LIMIT
) -> DataFrame:
    """Return each seven-day slice's distinct modification count, latest time and over-limit flag.

    Replays can arrive years late, so there is no watermark: the state store keeps one key per
    modification, partitioned across all tasks by contact and timestamp.
    """
    plan, slice_no = SlicePlan(), col("slice_no")
    return (
        versions.where(plan.covers(MODIFIED_PROPERTY))
        .select("id", MODIFIED_PROPERTY)
        .dropDuplicates()
        .groupBy(plan.number_of(MODIFIED_PROPERTY).alias("slice_no"))
        .agg(
            count("*").alias("modifications"),
            F.max(MODIFIED_PROPERTY).alias("slice_mark"),
        )
        .select(
            plan.start_of(slice_no).alias("slice_start"),
            plan.end_of(slice_no).alias("slice_end"),
            "modifications",
            "slice_mark",
            (col("modifications") > row_limit).alias("over_cap"),
        )
    )
