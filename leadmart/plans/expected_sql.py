"""Expected results of the entry points, as DuckDB SQL over the declared sources."""

from leadmart.ingest.expected_sql import SLICED_LOAD_START
from leadmart.marketing.expected_sql import CAMPAIGN_GROUPS, MARKETING_PERFORMANCE
from leadmart.sql_fragments import LANDED, QUARTER_END, leads_cte, listed_text
from leadmart.teams.expected_sql import TEAM_PERFORMANCE

_MODEL_PROPERTIES = (
    "utm_campaign",
    "utm_source",
    "utm_medium",
    "source_traffic",
    "lifecyclestage",
    "hs_lead_status",
    "hs_email_open",
    "hs_email_click",
    "crm_team_id",
    "crm_owner_id",
    "hs_last_sales_activity_date",
)

BUILD_ALL_MODELS = f"""
WITH stored(table_name, total, won, given_up) AS (
    SELECT 'marketing_performance', num_leads, num_contacts_converted, num_lost_leads
    FROM ({MARKETING_PERFORMANCE})
    UNION ALL
    SELECT 'team_performance', total_leads, leads_converted, leads_lost FROM ({TEAM_PERFORMANCE})
)
SELECT table_name, count(total) AS row_count, CAST(coalesce(sum(total), 0) AS BIGINT) AS leads,
    CAST(coalesce(sum(won), 0) AS BIGINT) AS converted,
    CAST(coalesce(sum(given_up), 0) AS BIGINT) AS lost
FROM (VALUES ('marketing_performance'), ('team_performance')) AS names(table_name)
LEFT JOIN stored USING (table_name) GROUP BY table_name
"""


def leads_after_loading(predicate: str = "true") -> str:
    """Build the `leads` CTE after appending the valid records that match `predicate`."""
    return f"""{LANDED}, enlarged AS (
    FROM contact_versions
    UNION ALL BY NAME
    SELECT page_id, record_no, id, createdat, updatedat,
        {", ".join(map(listed_text, _MODEL_PROPERTIES))}
    FROM records
    WHERE fault IS NULL AND EXISTS (FROM contact_properties) AND {predicate}
), {leads_cte("enlarged", "page_id DESC NULLS LAST, record_no DESC, load_seq DESC")}"""


DAILY_REFRESH = f"""
WITH {leads_after_loading(f"modified_at >= {SLICED_LOAD_START} AND modified_at < {QUARTER_END}")}
{CAMPAIGN_GROUPS}
"""
