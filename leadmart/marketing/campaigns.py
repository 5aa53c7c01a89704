"""Campaign and channel reports over the current leads.

There is one lead per contact, so row counts equal distinct contact counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from leadmart.functions.text import normalize_text
from leadmart.functions.times import utc_date
from leadmart.functions.traffic import channels_matched, traffic_channel
from leadmart.leads.staging import is_customer, is_lost, is_retained
from leadmart.operators.ranking import top_n_per_key

CAMPAIGN_KEYS = ("utm_campaign", "utm_source", "traffic", "utm_medium")
CAMPAIGN_INPUTS = (
    *CAMPAIGN_KEYS,
    "lead_status",
    "lifecycle_stage",
    "num_emails_opened",
    "num_emails_clicked",
)
TOP_KEYWORDS = 10


def marketing_performance(leads: DataFrame) -> DataFrame:
    """Aggregate leads, conversions, losses and CTR by campaign, source, channel and medium."""
    contributions = campaign_contributions(leads)
    sums = (
        F.sum(name).alias(name)
        for name in contributions.columns
        if name not in CAMPAIGN_KEYS
    )
    return campaign_rates(contributions.groupBy(*CAMPAIGN_KEYS).agg(*sums))


def campaign_contributions(leads: DataFrame) -> DataFrame:
    """Return the grouping keys and additive measures for each lead that has a campaign.

    Email counts are cast to decimal so their sums don't overflow, or drift when leads are removed.
    """
    opened = col("num_emails_opened")
    clicked = col("num_emails_clicked")
    measures = {
        "num_leads": lit(1),
        "num_contacts_converted": is_customer().cast("int"),
        "num_lost_leads": is_lost().cast("int"),
        "leads_with_clicks": clicked.isNotNull().cast("int"),
        "emails_opened": opened.cast("decimal(28)"),
        "emails_clicked": clicked.cast("decimal(28)"),
    }
    measure_cols = (value.alias(name) for name, value in measures.items())
    return leads.where(col("utm_campaign").isNotNull()).select(
        *CAMPAIGN_KEYS, *measure_cols
    )


def campaign_rates(totals: DataFrame) -> DataFrame:
    """Build the marketing table from campaign totals. CTR is null without opens or click counts."""
    clicks = when(col("leads_with_clicks") > 0, col("emails_clicked").cast("double"))
    opens = col("emails_opened").cast("double")
    return totals.select(
        *CAMPAIGN_KEYS,
        "num_leads",
        "num_contacts_converted",
        "num_lost_leads",
        try_divide("num_contacts_converted", "num_leads").alias("conversion_rate"),
        try_divide(clicks, opens).alias("email_click_through_rate"),
    )


def channel_funnel(leads: DataFrame) -> DataFrame:
    """Count leads at each funnel stage per channel, with customer and retained conversion rates."""
    stages = {
        "contacted": col("num_contacted_notes") > 0,
        "opened": col("num_emails_opened") > 0,
        "clicked": col("num_emails_clicked") > 0,
        "customers": is_customer(),
        "retained": is_retained(),
        "lost": is_lost(),
        "retained_customers": is_retained() & is_customer(),
    }
    counts = (count_if(condition).alias(name) for name, condition in stages.items())
    return (
        leads.groupBy("traffic")
        .agg(count("*").alias("leads"), *counts)
        .withColumn("customer_rate", try_divide("customers", "leads"))
        .withColumn("retained_rate", try_divide("retained", "leads"))
    )


def traffic_audit(contacts: DataFrame) -> DataFrame:
    """Return the assigned channel and lead count for each raw traffic source value.

    `channels_matched` is 0 if no rule matches the value and greater than 1 if it is ambiguous.
    """
    source_counts = contacts.groupBy("source_traffic").agg(count("*").alias("leads"))
    return source_counts.select(
        "source_traffic",
        traffic_channel("source_traffic").alias("traffic"),
        "leads",
        try_divide("leads", source_counts.agg(F.sum("leads")).scalar()).alias(
            "lead_share"
        ),
        channels_matched("source_traffic").alias("channels_matched"),
    )


def monthly_cohorts(leads: DataFrame) -> DataFrame:
    """Aggregate leads by campaign and creation month, with rates, deltas and running totals."""
    month = col("cohort_month")
    cohorts = (
        leads.where(col("utm_campaign").isNotNull())
        .groupBy(
            "utm_campaign", trunc(utc_date("created_at"), "month").alias("cohort_month")
        )
        .agg(
            count("*").alias("leads"),
            count_if(is_customer()).alias("customers"),
            count_if(is_lost()).alias("lost"),
        )
    )
    window = Window.partitionBy("utm_campaign").orderBy(month)
    is_consecutive = lag(month).over(window) == add_months(month, -1)
    prev_month_leads = when(is_consecutive, lag("leads").over(window)).otherwise(0)
    return cohorts.withColumns(
        {
            "conversion_rate": try_divide("customers", "leads"),
            "leads_change": col("leads") - prev_month_leads,
            "cumulative_leads": F.sum("leads").over(window),
            "cumulative_rate": F.sum("customers").over(window)
            / F.sum("leads").over(window),
        }
    )


def top_keywords(leads: DataFrame, n: int = TOP_KEYWORDS) -> DataFrame:
    """Return each campaign's top `n` search terms by customer count, ignoring case.

    The campaign total is ranked with its terms and always sorts first, so it passes the top-N
    filter. Shares can then be computed without putting all of a large campaign's terms in one task.
    """
    searches = leads.withColumn("term", normalize_text("utm_term")).where(
        col("utm_campaign").isNotNull() & (col("term") != "")
    )
    terms_and_totals = searches.groupingSets(
        [["utm_campaign", "term"], ["utm_campaign"]], "utm_campaign", "term"
    ).agg(count("*").alias("leads"), count_if(is_customer()).alias("customers"))
    rank_order = [desc("customers"), desc("leads"), asc_nulls_first("term")]
    campaign_leads = F.max("leads").over(Window.partitionBy("utm_campaign"))
    return (
        top_n_per_key(terms_and_totals, ["utm_campaign"], rank_order, n + 1, "place")
        .select(
            "utm_campaign",
            "term",
            (col("place") - 1).alias("term_rank"),
            "leads",
            "customers",
            try_divide("customers", "leads").alias("conversion_rate"),
            (col("leads") / campaign_leads).alias("lead_share"),
        )
        .where(col("term_rank") > 0)
    )


def campaign_case_value(leads: DataFrame, estimated_cases: DataFrame) -> DataFrame:
    """Aggregate the count and total `estimate` of open cases from each campaign's leads."""
    contact_totals = estimated_cases.groupBy("contact_id").agg(
        count("*").alias("cases"),
        count("estimate").alias("scored_cases"),
        F.sum("estimate").alias("total_estimate"),
    )
    sum_cols = ("cases", "scored_cases", "total_estimate")
    return (
        leads.join(contact_totals, "contact_id", "left")
        .groupBy("utm_campaign")
        .agg(
            count("*").alias("leads"),
            count("cases").alias("leads_with_case"),
            *(zeroifnull(F.sum(name)).alias(name) for name in sum_cols),
        )
        .withColumn("estimate_per_lead", try_divide("total_estimate", "leads"))
    )
