"""DuckDB queries over the declared sources for the team jobs' expected output."""

from leadmart.sql_fragments import (
    LEADS,
    QUARTER_START,
    VERSIONS,
    elapsed_days,
    parse_iso_time,
    utc,
    parse_bigint,
)

_ACTIVITY = parse_iso_time("hs_last_sales_activity_date")
_OUTCOMES = """count(createdat) AS total_leads,
    count(*) FILTER (hs_lead_status = 'Retained') AS leads_converted,
    count(*) FILTER (hs_lead_status = 'Lost') AS leads_lost"""
_CONVERSION_RATE = "leads_converted / nullif(total_leads, 0) AS conversion_rate"

TEAM_PERFORMANCE = f"""
WITH {LEADS}, totals AS (
    SELECT createdat AS created_at, CAST(hour({utc("createdat")}) AS INTEGER) AS hour,
        dayname({utc("createdat")}) AS day,
        crm_team_id AS team_id, crm_owner_id AS contact_owner_id,
        traffic, {_OUTCOMES}, {_CONVERSION_RATE}, leads_lost / total_leads AS loss_rate,
        avg({elapsed_days("createdat", "updatedat")}) AS avg_lead_conversion_time,
        avg({elapsed_days("createdat", _ACTIVITY)}) AS avg_lead_response_time
    FROM leads WHERE crm_team_id IS NOT NULL GROUP BY createdat, crm_team_id, crm_owner_id, traffic
)
SELECT totals.*, teams AS team_name, firstname AS owner_firstname, lastname AS owner_lastname
FROM totals LEFT JOIN owners ON id = contact_owner_id
"""

LEADS_WITH_OWNERS = f"""
WITH {LEADS}, directory AS (
    SELECT id AS known_id, coalesce(firstname || ' ' || lastname, firstname, lastname) AS full_name,
        teams[1] AS main_team
    FROM owners
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY full_name NULLS LAST, main_team NULLS LAST
    ) = 1
)
SELECT id AS contact_id, crm_owner_id, coalesce(known_id, 'dummy_owner_id') AS owner_id,
    if(known_id IS NULL, 'dummy_owner_name', full_name) AS owner_name,
    if(known_id IS NULL, 'dummy_team_name', main_team) AS team_name,
    known_id IS NULL AS is_placeholder
FROM leads LEFT JOIN directory ON known_id = crm_owner_id
"""

OWNER_SCORECARD = f"""
WITH {LEADS}, totals AS (
    SELECT crm_team_id AS team_id, crm_owner_id AS contact_owner_id,
        {_OUTCOMES}, {_CONVERSION_RATE},
        leads_lost / total_leads AS loss_rate,
        avg({elapsed_days("createdat", _ACTIVITY)}) AS avg_response_days
    FROM leads WHERE crm_team_id IS NOT NULL GROUP BY crm_team_id, crm_owner_id
)
SELECT *, sum(leads_converted) OVER team / sum(total_leads) OVER team AS team_conversion_rate,
    CAST(rank() OVER (team ORDER BY leads_converted DESC) AS INTEGER) AS team_rank,
    EXISTS (FROM owners WHERE id = contact_owner_id) AS known_owner
FROM totals WINDOW team AS (PARTITION BY team_id)
"""

NAMED_TEAM_PERFORMANCE = f"""
WITH {LEADS}, memberships AS (
    SELECT *, count(*) OVER (PARTITION BY member) AS team_count
    FROM (SELECT DISTINCT id AS member, unnest(teams) AS team_name FROM owners)
    WHERE team_name IS NOT NULL
)
SELECT team_name, count(DISTINCT member) AS members, {_OUTCOMES},
    count(createdat) FILTER (team_count > 1) AS shared_leads, {_CONVERSION_RATE}
FROM leads FULL JOIN memberships ON member = crm_owner_id GROUP BY team_name
"""

LEAD_ARRIVAL_BY_HOUR = f"""
WITH {LEADS}, grid AS (
    SELECT crm_team_id AS team_id, team_leads, dayname(moment) AS day,
        CAST(hour(moment) AS INTEGER) AS hour
    FROM (SELECT crm_team_id, count(*) AS team_leads FROM leads GROUP BY ALL),
        range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS week(moment)
    WHERE crm_team_id IS NOT NULL
)
SELECT team_id, day, hour, {_OUTCOMES}, {_CONVERSION_RATE}, total_leads / team_leads AS lead_share
FROM grid LEFT JOIN leads
    ON crm_team_id = team_id
    AND dayname({utc("createdat")}) = day AND hour({utc("createdat")}) = hour
GROUP BY team_id, day, hour, team_leads
"""

OPEN_LEAD_AGING = f"""
WITH {LEADS}
SELECT crm_owner_id AS contact_owner_id,
    CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30'
         WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_band,
    count(*) AS open_leads,
    count(*) - count(*) FILTER ({parse_bigint("num_contacted_notes")} > 0) AS never_contacted,
    avg(age) AS avg_age_days, CAST(max(age) AS INTEGER) AS max_age_days
FROM (SELECT *, {QUARTER_START} - CAST({utc("createdat")} AS DATE) AS age FROM leads)
WHERE coalesce(hs_lead_status, '') NOT IN ('Retained', 'Lost') GROUP BY ALL
"""

RESPONSE_HOURS = f"""
WITH {LEADS}
SELECT crm_team_id AS team_id, (epoch_us({_ACTIVITY}) - epoch_us(createdat)) / 3600000000 AS hours
FROM leads WHERE crm_team_id IS NOT NULL AND hours IS NOT NULL
"""

TIME_TO_RETENTION = f"""
WITH {VERSIONS}, retentions AS (
    SELECT crm_team_id, {elapsed_days("createdat", "updatedat")} AS span, EXISTS (
        FROM versions AS later
        WHERE later.id = own.id AND later.updatedat > own.updatedat
            AND later.hs_lead_status = 'Lost'
    ) AS was_lost
    FROM versions AS own WHERE hs_lead_status = 'Retained'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updatedat) = 1
)
SELECT crm_team_id AS team_id, count(*) AS retained, avg(span) AS avg_days,
    list(span ORDER BY span)[(count(*) * 50 + 99) // 100] AS median_days,
    list(span ORDER BY span)[(count(*) * 90 + 99) // 100] AS p90_days,
    count(*) FILTER (was_lost) AS later_lost
FROM retentions GROUP BY crm_team_id
"""

DAILY_OPEN_BACKLOG = f"""
WITH {VERSIONS}, spans AS (
    SELECT crm_team_id, hs_lead_status, CAST({utc("updatedat")} AS DATE) AS since,
        lead(since, 1, {QUARTER_START}) OVER (PARTITION BY id ORDER BY updatedat) AS until
    FROM versions
), held AS (
    SELECT crm_team_id, CAST(moment AS DATE) AS report_date, count(*) AS n
    FROM (
        SELECT crm_team_id, unnest(range(
            greatest(since, DATE '2019-12-31'), least(until, {QUARTER_START}), INTERVAL 1 DAY
        )) AS moment
        FROM spans WHERE coalesce(hs_lead_status, '') NOT IN ('Retained', 'Lost')
    ) GROUP BY ALL
), grid AS (
    SELECT crm_team_id, CAST(moment AS DATE) AS report_date
    FROM (SELECT DISTINCT crm_team_id FROM versions WHERE crm_team_id IS NOT NULL),
        range(DATE '2019-12-31', {QUARTER_START}, INTERVAL 1 DAY) AS days(moment)
)
SELECT crm_team_id AS team_id, report_date, coalesce(n, 0) AS open_leads,
    open_leads - lag(open_leads) OVER (PARTITION BY crm_team_id ORDER BY report_date) AS net_change
FROM grid LEFT JOIN held USING (crm_team_id, report_date)
QUALIFY net_change IS NOT NULL
"""
