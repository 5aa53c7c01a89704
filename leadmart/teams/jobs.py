"""Team and owner reporting jobs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from leadmart.functions.times import utc_now
from leadmart.ingest.raw_table import RAW_TABLE
from leadmart.ingest.slices import EXTRACTION_START
from leadmart.leads.staging import get_current_leads
from leadmart.sources.warehouse import Warehouse
from leadmart.teams import history, owners, performance


def team_performance(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    calendar: bool = False,
) -> DataFrame:
    """Rebuild the team table of lead counts, outcomes and mean conversion and response days."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    leads = get_current_leads(warehouse.read(RAW_TABLE))
    team_metrics = performance.team_performance(
        leads, warehouse.read("owners"), calendar
    )
    return warehouse.table("team_performance").replace(team_metrics)


def leads_with_owners(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich each lead with one owner and team name, defaulting to the placeholder owner."""
    read = Warehouse(spark, source_dir, warehouse_dir).read
    return owners.leads_with_owners(get_current_leads(read(RAW_TABLE)), read("owners"))


def owner_scorecard(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare owners within each team by lead count, outcomes and response time."""
    read = Warehouse(spark, source_dir, warehouse_dir).read
    return performance.owner_scorecard(
        get_current_leads(read(RAW_TABLE)), read("owners")
    )


def named_team_performance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report lead counts and outcomes per team name, based on owner team memberships."""
    read = Warehouse(spark, source_dir, warehouse_dir).read
    return performance.named_team_performance(
        get_current_leads(read(RAW_TABLE)), read("owners")
    )


def lead_arrival_by_hour(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report lead arrivals and conversion rates by team, weekday and hour."""
    raw = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    return performance.count_arrivals_by_hour(get_current_leads(raw))


def open_lead_aging(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Count each owner's open leads by age bucket, including how many were never contacted."""
    raw = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    return performance.open_lead_aging(get_current_leads(raw, as_of))


def approx_response_quantiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each team's median and tail response times to complement the team table's means."""
    raw = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    return performance.compute_response_quantiles(get_current_leads(raw))


def time_to_retention(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure each team's actual time from lead creation to first retention."""
    return history.time_to_retention(
        Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    )


def daily_open_backlog(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Reconstruct each team's end-of-day open lead backlog from 2020 through yesterday."""
    raw = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    yesterday = (as_of or utc_now().date()) - timedelta(days=1)
    return history.compute_daily_backlog(raw, EXTRACTION_START.date(), yesterday)
