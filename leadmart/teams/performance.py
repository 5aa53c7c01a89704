"""Team and owner reports over the current leads.

Leads are always aggregated first. Owner joins and window functions run on the aggregates, which
avoids data skew when one team or owner has most of the leads.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    lit,
    map_from_entries,
    percentile_approx,
    rank,
    sequence,
    size,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from leadmart.functions.numbers import truncated_quotient
from leadmart.functions.times import (
    calendar_days,
    elapsed_days,
    hours_between,
    iso_time,
    utc_date,
    utc_hour,
    weekday_name,
)
from leadmart.leads.staging import is_lost, is_open, is_retained
from leadmart.operators.joins import join_dimension
from leadmart.teams.owners import get_team_memberships, with_known_owner

TEAM_KEYS = ("created_at", "team_id", "contact_owner_id", "traffic")
TEAM_INPUTS = (*TEAM_KEYS, "lead_status", "updated_at", "last_activity_date")
OUTCOMES = ("total_leads", "leads_converted", "leads_lost")

# Inclusive upper bound in days for each age bucket; older leads fall into OLDEST_AGE_BUCKET.
AGE_BUCKETS = {"0-7": 7, "8-30": 30, "31-90": 90}
OLDEST_AGE_BUCKET = "91+"

_HOURS_PER_WEEK = 7 * 24


def team_performance(
    leads: DataFrame, owners: DataFrame, calendar: bool = False
) -> DataFrame:
    """Aggregate lead outcomes and mean conversion and response days, adding owner name and teams.

    The grain is creation timestamp, team, owner and channel. Duplicate owner ids fan out to one
    row per owner record. Days are whole 24-hour periods, or UTC calendar days if `calendar`
    is set.
    """
    contributions = team_contributions(leads, calendar)
    sums = (
        F.sum(name).alias(name)
        for name in contributions.columns
        if name not in TEAM_KEYS
    )
    return compute_team_rates(contributions.groupBy(*TEAM_KEYS).agg(*sums), owners)


def team_contributions(leads: DataFrame, calendar: bool = False) -> DataFrame:
    """Return the grouping keys and additive measures for each lead assigned to a team."""
    days_between = calendar_days if calendar else elapsed_days
    measures = dict(zip(OUTCOMES, (lit(1), is_retained(), is_lost()), strict=True))
    for metric, end_column in {
        "conversion": "updated_at",
        "response": "activity_at",
    }.items():
        days = days_between("created_at", end_column)
        measures |= {f"{metric}_days": days, f"{metric}_spans": days.isNotNull()}
    measure_columns = (
        value.cast("bigint").alias(name) for name, value in measures.items()
    )
    return _get_team_leads(leads).select(*TEAM_KEYS, *measure_columns)


def compute_team_rates(totals: DataFrame, owners: DataFrame) -> DataFrame:
    """Build the team table from aggregated totals, adding rates, averages and owner details."""
    owner_details = owners.selectExpr(
        "id AS contact_owner_id",
        "teams AS team_name",
        "firstname AS owner_firstname",
        "lastname AS owner_lastname",
    )
    return join_dimension(totals, owner_details, ["contact_owner_id"]).select(
        "created_at",
        utc_hour("created_at").alias("hour"),
        weekday_name(weekday(utc_date("created_at"))).alias("day"),
        "team_id",
        "contact_owner_id",
        "traffic",
        *OUTCOMES,
        *_outcome_rates(),
        try_divide("conversion_days", "conversion_spans").alias(
            "avg_lead_conversion_time"
        ),
        try_divide("response_days", "response_spans").alias("avg_lead_response_time"),
        *owner_details.columns[1:],
    )


def owner_scorecard(leads: DataFrame, owners: DataFrame) -> DataFrame:
    """Aggregate lead outcomes and response time per owner, ranked by conversions within a team."""
    response_days = elapsed_days("created_at", "activity_at")
    totals = (
        _get_team_leads(leads)
        .groupBy("team_id", "contact_owner_id")
        .agg(*_outcome_counts(), avg(response_days).alias("avg_response_days"))
    )
    team_window = Window.partitionBy("team_id")
    team_rate = F.sum("leads_converted").over(team_window) / F.sum("total_leads").over(
        team_window
    )
    ranked = totals.select(
        "team_id",
        "contact_owner_id",
        *OUTCOMES,
        *_outcome_rates(),
        "avg_response_days",
        team_rate.alias("team_conversion_rate"),
        rank().over(team_window.orderBy(desc("leads_converted"))).alias("team_rank"),
    )
    return with_known_owner(ranked, owners, "contact_owner_id")


def named_team_performance(leads: DataFrame, owners: DataFrame) -> DataFrame:
    """Aggregate lead counts and outcomes per team name, based on owner team memberships.

    A lead counts toward each of its owner's teams; `shared_leads` counts those in multiple teams.
    Leads whose owner has no team are grouped under a null name. Teams without leads are included.
    """
    owner_totals = leads.groupBy("contact_owner_id").agg(*_outcome_counts())
    shared_leads = when(size("team_names") > 1, col("total_leads"))
    return (
        owner_totals.join(get_team_memberships(owners), "contact_owner_id", "full")
        .withColumns(
            {"shared_leads": shared_leads, "team_name": explode_outer("team_names")}
        )
        .groupBy("team_name")
        .agg(
            F.count("team_name").alias("members"),
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in (*OUTCOMES, "shared_leads")
            ),
        )
        .withColumn("conversion_rate", try_divide("leads_converted", "total_leads"))
    )


def count_arrivals_by_hour(leads: DataFrame) -> DataFrame:
    """Count new leads and their outcomes per team for all 168 UTC hours of the week."""
    hour_of_week = weekday(utc_date("created_at")) * 24 + utc_hour("created_at")
    slot = col("slot")
    team_histograms = (
        _get_team_leads(leads)
        .groupBy("team_id", hour_of_week.alias("slot"))
        .agg(struct(*_outcome_counts()).alias("counts"))
        .groupBy("team_id")
        .agg(
            map_from_entries(collect_list(struct(slot, "counts"))).alias("week"),
            F.sum("counts.total_leads").alias("team_leads"),
        )
    )
    slot_counts = try_element_at("week", slot)
    return (
        team_histograms.withColumn(
            "slot", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
        )
        .withColumns({name: zeroifnull(slot_counts[name]) for name in OUTCOMES})
        .select(
            "team_id",
            weekday_name(truncated_quotient(slot, 24).cast("int")).alias("day"),
            (slot % 24).alias("hour"),
            *OUTCOMES,
            try_divide("leads_converted", "total_leads").alias("conversion_rate"),
            try_divide("total_leads", "team_leads").alias("lead_share"),
        )
    )


def open_lead_aging(leads: DataFrame) -> DataFrame:
    """Count each owner's open leads by age bucket, including how many were never contacted."""
    age = col("lead_age_in_days")
    buckets = (when(age <= max_age, label) for label, max_age in AGE_BUCKETS.items())
    return (
        leads.where(is_open())
        .groupBy(
            "contact_owner_id",
            coalesce(*buckets, lit(OLDEST_AGE_BUCKET)).alias("age_band"),
        )
        .agg(
            F.count("*").alias("open_leads"),
            count_if(zeroifnull("num_contacted_notes") <= 0).alias("never_contacted"),
            avg(age).alias("avg_age_days"),
            F.max(age).alias("max_age_days"),
        )
    )


def compute_response_quantiles(leads: DataFrame) -> DataFrame:
    """Estimate each team's p50, p90 and p99 hours from lead creation to last sales activity.

    Results are observed response times with a rank error of at most 0.05% of the team's leads.
    """
    percentiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    quantiles = percentile_approx("hours", list(percentiles.values()), accuracy=2_000)
    return (
        _get_team_leads(leads)
        .withColumn("hours", hours_between("created_at", "activity_at"))
        .groupBy("team_id")
        .agg(F.count("hours").alias("leads"), quantiles.alias("quantiles"))
        .where(col("leads") > 0)
        .select(
            "team_id",
            "leads",
            *(get("quantiles", i).alias(q) for i, q in enumerate(percentiles)),
        )
    )


def _get_team_leads(leads: DataFrame) -> DataFrame:
    """Filter to leads assigned to a team and parse their last sales activity timestamp."""
    team_leads = leads.where(col("team_id").isNotNull())
    return team_leads.withColumn("activity_at", iso_time("last_activity_date"))


def _outcome_counts() -> list[Column]:
    counts = (F.count("*"), count_if(is_retained()), count_if(is_lost()))
    return [count.alias(name) for name, count in zip(OUTCOMES, counts, strict=True)]


def _outcome_rates() -> list[Column]:
    return [
        try_divide("leads_converted", "total_leads").alias("conversion_rate"),
        try_divide("leads_lost", "total_leads").alias("loss_rate"),
    ]
