"""Time-dependent jobs, pinned to the second quarter of 2025.

Results do not depend on the run date, so they are reproducible for audits and comparisons between
releases. Reports are as of the first day of the quarter, and loads use its end as the cutoff.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from leadmart.contacts import jobs as contacts
from leadmart.ingest import jobs as ingest
from leadmart.leads import jobs as leads
from leadmart.plans import jobs as plans
from leadmart.teams import jobs as teams

QUARTER_START = date(2025, 4, 1)
QUARTER_END = datetime(2025, 7, 1, tzinfo=UTC)
YEAR_STARTS = tuple(datetime(year, 1, 1, tzinfo=UTC) for year in (2023, 2024, 2025))


def load_contacts_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append records modified between the stored watermark and the end of the quarter."""
    return ingest.load_contacts_incremental(spark, source_dir, until=QUARTER_END)


def preview_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview what a load up to the end of the quarter would accept, reject and skip."""
    return ingest.preview_incremental_load(spark, source_dir, until=QUARTER_END)


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load up to the end of the quarter, rebuild both tables and return the marketing table."""
    return plans.daily_refresh(spark, source_dir, until=QUARTER_END)


def slice_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan the time slices of a full extraction up to the end of the quarter."""
    return ingest.slice_volumes(spark, source_dir, until=QUARTER_END)


def split_crowded_slices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bisect the oversized time slices of a full extraction up to the end of the quarter."""
    return ingest.split_crowded_slices(spark, source_dir, until=QUARTER_END)


def staged_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage leads with their age as of the start of the quarter."""
    return leads.staged_leads(spark, source_dir, as_of=QUARTER_START)


def open_lead_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each owner's open leads by age as of the start of the quarter."""
    return teams.open_lead_aging(spark, source_dir, as_of=QUARTER_START)


def daily_open_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconstruct each team's open lead backlog for every day before the quarter."""
    return teams.daily_open_backlog(spark, source_dir, as_of=QUARTER_START)


def contacts_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return point-in-time snapshots of every contact at the start of 2023, 2024 and 2025."""
    return contacts.contacts_as_of(spark, source_dir, instants=YEAR_STARTS)
