"""Expected results of the marketing jobs, as DuckDB SQL over the declared sources."""

from leadmart.estimator.expected_sql import scored
from leadmart.sql_fragments import LEADS, VERSIONS, utc, parse_bigint

_CUSTOMERS = "count(*) FILTER (lifecyclestage = 'customer')"
_LOST = "count(*) FILTER (hs_lead_status = 'Lost')"

CAMPAIGN_GROUPS = f"""
SELECT utm_campaign, utm_source, traffic, utm_medium, count(*) AS num_leads,
    {_CUSTOMERS} AS num_contacts_converted, {_LOST} AS num_lost_leads,
    {_CUSTOMERS} / count(*) AS conversion_rate,
    sum({parse_bigint("hs_email_click")})
        / nullif(sum({parse_bigint("hs_email_open")}), 0) AS email_click_through_rate
FROM leads WHERE utm_campaign IS NOT NULL GROUP BY ALL
"""

MARKETING_PERFORMANCE = f"WITH {LEADS} {CAMPAIGN_GROUPS}"

CHANNEL_FUNNEL = f"""
WITH {LEADS}
SELECT traffic, count(*) AS leads,
    count(*) FILTER ({parse_bigint("num_contacted_notes")} > 0) AS contacted,
    count(*) FILTER ({parse_bigint("hs_email_open")} > 0) AS opened,
    count(*) FILTER ({parse_bigint("hs_email_click")} > 0) AS clicked,
    {_CUSTOMERS} AS customers, count(*) FILTER (hs_lead_status = 'Retained') AS retained,
    {_LOST} AS lost,
    count(*) FILTER (hs_lead_status = 'Retained' AND lifecyclestage = 'customer')
        AS retained_customers,
    customers / count(*) AS customer_rate, retained / count(*) AS retained_rate
FROM leads GROUP BY traffic
"""

TRAFFIC_CHANNEL_AUDIT = f"""
WITH {LEADS}, patterns(pattern) AS (
    VALUES ('google'), ('fb|facebook'), ('tik ?tok'), ('youtube'), ('bing'), ('quora'),
        ('snapchat'), ('instagram')
)
SELECT *, (
    SELECT CAST(count(*) AS INTEGER) FROM patterns
    WHERE regexp_matches(lower(source_traffic), pattern)
) AS channels_matched
FROM (
    SELECT source_traffic, traffic, count(*) AS leads,
        count(*) / sum(count(*)) OVER () AS lead_share
    FROM leads GROUP BY source_traffic, traffic
)
"""

MONTHLY_COHORT_CONVERSION = f"""
WITH {LEADS}, cohorts AS (
    SELECT utm_campaign, CAST(date_trunc('month', {utc("createdat")}) AS DATE) AS cohort_month,
        count(*) AS leads, {_CUSTOMERS} AS customers, {_LOST} AS lost
    FROM leads WHERE utm_campaign IS NOT NULL GROUP BY ALL
)
SELECT own.*, own.customers / own.leads AS conversion_rate,
    CAST(max(own.leads) - coalesce(sum(earlier.leads) FILTER (
        earlier.cohort_month + INTERVAL 1 MONTH = own.cohort_month
    ), 0) AS BIGINT) AS leads_change,
    CAST(sum(earlier.leads) AS BIGINT) AS cumulative_leads,
    sum(earlier.customers) / sum(earlier.leads) AS cumulative_rate
FROM cohorts AS own JOIN cohorts AS earlier
    ON earlier.utm_campaign = own.utm_campaign AND earlier.cohort_month <= own.cohort_month
GROUP BY ALL
"""

TOP_CAMPAIGN_KEYWORDS = f"""
WITH {LEADS}, terms AS (
    SELECT utm_campaign, lower(trim(utm_term, ' ')) AS term, count(*) AS n,
        {_CUSTOMERS} AS customers
    FROM leads WHERE utm_campaign IS NOT NULL AND trim(utm_term, ' ') <> '' GROUP BY ALL
)
SELECT utm_campaign, term, CAST(row_number() OVER (
        PARTITION BY utm_campaign ORDER BY customers DESC, n DESC, term
    ) AS INTEGER) AS term_rank,
    n AS leads, customers, customers / n AS conversion_rate,
    n / sum(n) OVER (PARTITION BY utm_campaign) AS lead_share
FROM terms QUALIFY term_rank <= 10
"""

CAMPAIGN_CASE_VALUE = f"""
WITH {LEADS}, {scored("open_cases")}
SELECT utm_campaign, count(DISTINCT id) AS leads, count(DISTINCT contact_id) AS leads_with_case,
    count(case_id) AS cases, count(estimate) AS scored_cases,
    coalesce(sum(estimate), 0) AS total_estimate,
    total_estimate / count(DISTINCT id) AS estimate_per_lead
FROM leads LEFT JOIN scored ON contact_id = id AND set_name = 'encoded' GROUP BY utm_campaign
"""

CLICK_CONVERSION_EXPORT = f"""
WITH {VERSIONS}
SELECT gclid, first(id ORDER BY updatedat, id) AS contact_id, min(updatedat) AS converted_at,
    first(utm_campaign ORDER BY updatedat, id) AS utm_campaign, count(DISTINCT id) AS contacts
FROM versions WHERE lifecyclestage = 'customer' AND gclid <> '' GROUP BY gclid
"""

FIRST_AND_LAST_TOUCH = f"""
WITH {VERSIONS}, journeys AS (
    SELECT list(utm_campaign ORDER BY updatedat) FILTER (utm_campaign IS NOT NULL) AS touches,
        last(lifecyclestage ORDER BY updatedat) = 'customer' AS is_customer
    FROM versions GROUP BY id
)
SELECT utm_campaign, count(*) FILTER (utm_campaign = touches[1]) AS first_touch_leads,
    count(*) FILTER (utm_campaign = touches[-1]) AS last_touch_leads,
    count(*) FILTER (utm_campaign = touches[1] AND is_customer) AS first_touch_customers,
    count(*) FILTER (utm_campaign = touches[-1] AND is_customer) AS last_touch_customers,
    coalesce(sum(1 / list_unique(touches)) FILTER (is_customer), 0) AS shared_customers
FROM (SELECT *, unnest(list_distinct(touches)) AS utm_campaign FROM journeys) GROUP BY ALL
"""

EXACT_CAMPAIGN_REACH = f"""
SELECT utm_campaign, activity_year, count(*) AS row_count, count(DISTINCT id) AS contacts
FROM (SELECT *, year({utc("updatedat")}) AS activity_year FROM contact_versions)
WHERE utm_campaign IS NOT NULL AND updatedat IS NOT NULL
GROUP BY utm_campaign, ROLLUP (activity_year)
"""
