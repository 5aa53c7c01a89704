"""Typed lead staging models used by the marketing and team reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from leadmart.contacts.current import get_latest_versions
from leadmart.functions.numbers import whole_number
from leadmart.functions.times import age_in_days, calendar_days, elapsed_days, iso_time
from leadmart.functions.traffic import traffic_channel

# Marketing defines conversion by lifecycle stage; the sales teams define it by lead status.
CUSTOMER_STAGE = "customer"
RETAINED_STATUS = "Retained"
LOST_STATUS = "Lost"

COUNT_COLUMNS = ("num_notes", "hs_email_open", "hs_email_click", "num_contacted_notes")

# Mapping from raw column names to staged column names.
STAGED_NAMES = {
    "id": "contact_id",
    "createdat": "created_at",
    "updatedat": "updated_at",
    "firstname": "firstname",
    "lastname": "lastname",
    "email": "email",
    "hs_lead_status": "lead_status",
    "qualified_score": "qualified_score",
    "marketing_organic_lead_status": "marketing_organic_lead_status",
    "lifecyclestage": "lifecycle_stage",
    "hs_email_last_open_date": "last_email_open",
    "hs_last_sales_activity_date": "last_activity_date",
    "num_notes": "num_notes",
    "hs_email_open": "num_emails_opened",
    "hs_email_click": "num_emails_clicked",
    "num_contacted_notes": "num_contacted_notes",
    "utm_campaign": "utm_campaign",
    "utm_source": "utm_source",
    "utm_medium": "utm_medium",
    "utm_term": "utm_term",
    "utm_content": "utm_content",
    "gclid": "gclid",
    "crm_owner_id": "contact_owner_id",
    "crm_team_id": "team_id",
}
STAGING_INPUTS = (*STAGED_NAMES, "source_traffic")


def get_current_leads(raw: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one staged lead per contact, using its latest version in the raw log."""
    return stage_leads(get_latest_versions(raw), as_of)


def stage_leads(
    contacts: DataFrame, as_of: date | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Rename contact columns for reporting, parse counts, and add lead age and traffic channel.

    Age is computed at `as_of`, which defaults to today. Non-integer counts become null;
    `leadmart.leads.checks` detects them. `keep` lists additional raw columns to pass through.
    """
    return contacts.select(
        *(
            (
                whole_number(raw_name) if raw_name in COUNT_COLUMNS else col(raw_name)
            ).alias(name)
            for raw_name, name in STAGED_NAMES.items()
        ),
        age_in_days("createdat", as_of).alias("lead_age_in_days"),
        traffic_channel("source_traffic").alias("traffic"),
        *keep,
    )


def is_customer(stage_col: str = "lifecycle_stage") -> Column:
    """Return whether marketing counts the lead as converted."""
    return col(stage_col).eqNullSafe(CUSTOMER_STAGE)


def is_retained(status_col: str = "lead_status") -> Column:
    """Return whether the sales teams count the lead as converted."""
    return col(status_col).eqNullSafe(RETAINED_STATUS)


def is_lost(status_col: str = "lead_status") -> Column:
    """Return whether the lead is marked as lost."""
    return col(status_col).eqNullSafe(LOST_STATUS)


def is_open(status_col: str = "lead_status") -> Column:
    """Return whether the lead is neither retained nor lost. A null status counts as open."""
    return ~is_retained(status_col) & ~is_lost(status_col)


def lead_durations(leads: DataFrame) -> DataFrame:
    """Compute the days from each lead's creation to its last update and last sales activity.

    Elapsed days count full 24-hour periods; calendar days count UTC date boundaries crossed.
    """
    return leads.withColumn("activity_at", iso_time("last_activity_date")).select(
        "contact_id",
        elapsed_days("created_at", "updated_at").alias("update_elapsed_days"),
        calendar_days("created_at", "updated_at").alias("update_calendar_days"),
        elapsed_days("created_at", "activity_at").alias("activity_elapsed_days"),
        calendar_days("created_at", "activity_at").alias("activity_calendar_days"),
    )
