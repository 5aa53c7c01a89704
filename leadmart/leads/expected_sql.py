"""Expected results of the lead jobs, as DuckDB SQL over the declared sources."""

from leadmart.sql_fragments import (
    LEADS,
    QUARTER_START,
    elapsed_days,
    parse_iso_time,
    utc,
    parse_bigint,
)

STAGED_LEADS = f"""
WITH {LEADS}
SELECT id AS contact_id, createdat AS created_at, updatedat AS updated_at,
    firstname, lastname, email, hs_lead_status AS lead_status, qualified_score,
    marketing_organic_lead_status, lifecyclestage AS lifecycle_stage,
    hs_email_last_open_date AS last_email_open, hs_last_sales_activity_date AS last_activity_date,
    {parse_bigint("num_notes")} AS num_notes,
    {parse_bigint("hs_email_open")} AS num_emails_opened,
    {parse_bigint("hs_email_click")} AS num_emails_clicked,
    {parse_bigint("num_contacted_notes")} AS num_contacted_notes,
    utm_campaign, utm_source, utm_medium, utm_term, utm_content, gclid,
    crm_owner_id AS contact_owner_id, crm_team_id AS team_id,
    CAST({QUARTER_START} - CAST({utc("createdat")} AS DATE) AS INTEGER) AS lead_age_in_days, traffic
FROM leads
"""

MALFORMED_LEAD_VALUES = f"""
WITH {LEADS}, texts AS (
    UNPIVOT leads
    ON num_notes, hs_email_open, hs_email_click, num_contacted_notes, hs_last_sales_activity_date
    INTO NAME column_name VALUE raw_value
)
SELECT id AS contact_id, column_name, raw_value,
    CASE WHEN column_name LIKE '%date' THEN 'timestamp' ELSE 'integer' END AS expected
FROM texts
WHERE CASE expected WHEN 'timestamp' THEN {parse_iso_time("raw_value")} IS NULL
                    ELSE {parse_bigint("raw_value")} IS NULL END
"""

LEAD_DURATIONS = f"""
WITH {LEADS}
SELECT id AS contact_id,
    {elapsed_days("createdat", "updatedat")} AS update_elapsed_days,
    date_diff('day', {utc("createdat")}, {utc("updatedat")}) AS update_calendar_days,
    {elapsed_days("createdat", "activity")} AS activity_elapsed_days,
    date_diff('day', {utc("createdat")}, {utc("activity")}) AS activity_calendar_days
FROM (SELECT *, {parse_iso_time("hs_last_sales_activity_date")} AS activity FROM leads)
"""

DUPLICATE_LEAD_CLUSTERS = f"""
WITH RECURSIVE {LEADS}, held AS (
    SELECT id, lower(trim(email, ' ')) AS key FROM leads WHERE contains(email, '@')
    UNION ALL
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS key FROM leads WHERE length(key) >= 7
), linking AS (
    SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY key) <= 20
), reach(id, other) AS (
    SELECT id, id FROM leads
    UNION
    SELECT reach.id, far.id
    FROM reach JOIN linking AS near ON near.id = other JOIN linking AS far ON far.key = near.key
)
SELECT reach.id AS contact_id, first(other ORDER BY createdat, other) AS cluster_id,
    count(*) AS cluster_size
FROM reach JOIN leads ON leads.id = other GROUP BY reach.id
"""
