"""Campaign and channel reporting jobs."""

from pyspark.sql import DataFrame, SparkSession

from leadmart.contacts.current import get_latest_versions
from leadmart.estimator.scoring import estimate_by_set, load_published_models
from leadmart.ingest.raw_table import RAW_TABLE
from leadmart.leads.staging import get_current_leads
from leadmart.marketing import attribution, campaigns
from leadmart.operators.lineage import materialize
from leadmart.sources.warehouse import Warehouse


def marketing_performance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the campaign table of leads, conversions, losses and email click-through rate."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    leads = get_current_leads(warehouse.read(RAW_TABLE))
    return warehouse.table("marketing_performance").replace(
        campaigns.marketing_performance(leads)
    )


def channel_funnel(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count contacted, engaged and converted leads per traffic channel."""
    raw_df = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    return campaigns.channel_funnel(get_current_leads(raw_df))


def traffic_channel_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the channel assigned to each raw traffic source value."""
    raw_df = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    return campaigns.traffic_audit(get_latest_versions(raw_df))


def monthly_cohort_conversion(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track each campaign's lead volume and conversion by month of lead creation."""
    raw_df = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    return campaigns.monthly_cohorts(get_current_leads(raw_df))


def top_campaign_keywords(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank each campaign's top ten search terms by customer count."""
    raw_df = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    return campaigns.top_keywords(get_current_leads(raw_df))


def campaign_case_value(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    set_name: str = "encoded",
) -> DataFrame:
    """Sum the estimated settlements of open cases from each campaign's leads."""
    read = Warehouse(spark, source_dir, warehouse_dir).read
    models = load_published_models(read("coefficient_sets"), only=set_name)
    cases = estimate_by_set(read("open_cases"), models)
    return campaigns.campaign_case_value(get_current_leads(read(RAW_TABLE)), cases)


def click_conversion_export(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export one conversion per ad click ID as CSV, for upload to the ad platform."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    conversions = materialize(attribution.click_conversions(warehouse.read(RAW_TABLE)))
    warehouse.export_csv("click_conversions", conversions)
    return conversions


def first_and_last_touch(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Attribute leads and customers to campaigns with first-touch, last-touch and linear models."""
    raw_df = Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    return attribution.touch_attribution(raw_df)


def approx_campaign_reach(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate how many distinct contacts each campaign reached, per year and overall."""
    return attribution.campaign_reach(
        Warehouse(spark, source_dir, warehouse_dir).read(RAW_TABLE)
    )
