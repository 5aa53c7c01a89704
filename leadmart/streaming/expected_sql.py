"""DuckDB queries over the sources for the streaming jobs' expected output after all input."""

from leadmart.estimator.expected_sql import scored
from leadmart.ingest.expected_sql import LISTED_FILL_CTE
from leadmart.marketing.expected_sql import CAMPAIGN_GROUPS
from leadmart.plans.expected_sql import leads_after_loading
from leadmart.sql_fragments import (
    EXTRACTION_START,
    LANDED,
    LEADS,
    WEEK_MICROS,
    from_micros,
    listed_text,
)
from leadmart.teams.expected_sql import TEAM_PERFORMANCE
from leadmart.vehicles.expected_sql import standardized

STREAM_LOAD_PAGES = f"""
WITH {LANDED}, {LISTED_FILL_CTE}
SELECT page_id, record_no, id, createdat, updatedat, modified_at AS hs_lastmodifieddate,
    {listed_text("email")}, {listed_text("hs_lead_status")},
    CAST(coalesce(n, 0) AS INTEGER) AS filled
FROM records LEFT JOIN fill USING (page_id, record_no)
WHERE fault IS NULL AND EXISTS (FROM contact_properties)
"""

STREAM_CURRENT_CONTACTS = f"""
WITH {LEADS}
SELECT id, createdat, updatedat, email, hs_lead_status, lifecyclestage, utm_campaign,
    crm_owner_id, crm_team_id, load_seq
FROM leads
"""

STREAM_MARKETING_PERFORMANCE = f"WITH {LEADS} {CAMPAIGN_GROUPS}"

STREAM_SLICE_VOLUMES = f"""
WITH changes AS (
    SELECT DISTINCT id, hs_lastmodifieddate AS moment,
        epoch_us(moment) - (epoch_us(moment) - epoch_us({EXTRACTION_START})) % {WEEK_MICROS} AS low
    FROM contact_versions WHERE hs_lastmodifieddate >= {EXTRACTION_START}
)
SELECT {from_micros("low")} AS slice_start, {from_micros(f"low + {WEEK_MICROS}")} AS slice_end,
    count(*) AS modifications, max(moment) AS slice_mark, count(*) > 10000 AS over_cap
FROM changes GROUP BY low
"""

STREAM_FIRST_CONVERSIONS = """
SELECT id AS contact_id, updatedat AS converted_at, crm_owner_id, crm_team_id, utm_campaign,
    EXISTS (FROM owners WHERE owners.id = crm_owner_id) AS known_owner
FROM contact_versions
WHERE createdat IS NOT NULL AND updatedat IS NOT NULL AND hs_lead_status = 'Retained'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updatedat, load_seq DESC) = 1
"""

STREAM_SCORE_CASES = f"""
WITH {standardized("open_cases")}, {scored("standardized")}
SELECT case_id, matched, make, model, estimate FROM scored WHERE set_name = 'plain'
"""

STREAM_TEAM_PERFORMANCE = TEAM_PERFORMANCE

STREAM_WAREHOUSE = f"""
WITH stored(table_name, traffic, total, won, given_up) AS (
    SELECT 'marketing_performance', traffic, num_leads, num_contacts_converted, num_lost_leads
    FROM (WITH {leads_after_loading()} {CAMPAIGN_GROUPS})
    UNION ALL
    SELECT 'team_performance', traffic, total_leads, leads_converted, leads_lost
    FROM ({TEAM_PERFORMANCE.replace(LEADS, leads_after_loading())})
)
SELECT table_name, traffic, count(*) AS row_count, sum(total)::BIGINT AS leads,
    sum(won)::BIGINT AS converted, sum(given_up)::BIGINT AS lost
FROM stored GROUP BY ALL
"""
