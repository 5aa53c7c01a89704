"""Expected results of the raw log jobs, as DuckDB SQL over the declared sources."""

from leadmart.sql_fragments import LANDED, LEADS, VERSIONS, property_text, utc

_MERGED_PROPERTIES = (
    "email",
    "hs_lead_status",
    "lifecyclestage",
    "utm_campaign",
    "crm_owner_id",
)

CLEAN_CONTACTS = (
    f"WITH {LEADS} SELECT * EXCLUDE (traffic) FROM leads ORDER BY createdat DESC"
)

DISTINCT_TRAFFIC_SOURCES = "SELECT source_traffic FROM contact_versions GROUP BY ALL"

DISTINCT_CREATED_DATES = f"""
SELECT CAST({utc("createdat")} AS DATE) AS date FROM contact_versions
GROUP BY ALL ORDER BY 1 DESC NULLS LAST
"""

UPSERT_CURRENT_CONTACTS = f"""
WITH {LANDED}, {LEADS}, changes AS (
    SELECT id, createdat, updatedat, {", ".join(map(property_text, _MERGED_PROPERTIES))}
    FROM records WHERE fault IS NULL AND createdat IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updatedat DESC NULLS LAST, page_id DESC, record_no DESC
    ) = 1
), actions AS (
    SELECT id, CASE
        WHEN leads.id IS NULL THEN 'inserted' WHEN changes.id IS NULL THEN 'untouched'
        WHEN leads.updatedat IS NULL OR changes.updatedat >= leads.updatedat THEN 'updated'
        ELSE 'stale' END AS merge_action
    FROM leads FULL JOIN changes USING (id)
)
SELECT * FROM changes JOIN actions USING (id) WHERE merge_action IN ('inserted', 'updated')
UNION ALL
SELECT id, createdat, updatedat, {", ".join(_MERGED_PROPERTIES)}, merge_action
FROM leads JOIN actions USING (id) WHERE merge_action IN ('stale', 'untouched')
"""

COMPACT_RAW_CONTACTS = """
SELECT last_seq AS load_seq, id, updatedat, copies, first_loaded_at
FROM (
    SELECT * EXCLUDE (load_seq, loaded_at),
        max(load_seq) AS last_seq, count(*) AS copies, min(loaded_at) AS first_loaded_at
    FROM contact_versions GROUP BY ALL
)
"""

LATE_ARRIVALS = f"""
WITH arrivals AS (
    SELECT *, load_seq > min(load_seq) OVER (PARTITION BY id, updatedat) AS is_replay,
        max(updatedat) OVER (PARTITION BY id ORDER BY load_seq) > updatedat AS is_behind
    FROM (SELECT DISTINCT load_seq, id, updatedat, loaded_at FROM contact_versions)
)
SELECT CAST({utc("loaded_at")} AS DATE) AS load_date, count(*) AS loaded,
    count(*) - count(updatedat) AS undated, count(updatedat) FILTER (is_replay) AS replayed,
    count(*) FILTER (is_behind AND NOT is_replay) AS out_of_order,
    max((epoch_us(loaded_at) - epoch_us(updatedat)) // 3600000000)
        FILTER (NOT is_replay) AS max_delay_hours
FROM arrivals GROUP BY ALL
"""

SOURCE_CHECKS = """
WITH checks(check_name, checked, failed) AS (
    SELECT 'created_missing', count(*), count(*) - count(createdat) FROM contact_versions
    UNION ALL
    SELECT 'updated_missing', count(*), count(*) - count(updatedat) FROM contact_versions
    UNION ALL
    SELECT 'updated_before_created', count(*), count(*) FILTER (updatedat < createdat)
    FROM contact_versions WHERE createdat IS NOT NULL AND updatedat IS NOT NULL
    UNION ALL
    SELECT 'owner_unknown', count(*), count(*) FILTER (crm_owner_id NOT IN (SELECT id FROM owners))
    FROM contact_versions WHERE crm_owner_id IS NOT NULL
    UNION ALL
    SELECT 'created_unstable', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(DISTINCT createdat) AS n FROM contact_versions GROUP BY id)
    UNION ALL
    SELECT 'status_conflict', count(*), count(*) FILTER (n > 1)
    FROM (
        SELECT count(DISTINCT [hs_lead_status]) AS n FROM contact_versions
        WHERE updatedat IS NOT NULL GROUP BY id, updatedat
    )
    UNION ALL
    SELECT 'owner_repeated', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM owners GROUP BY id)
)
SELECT *, failed = 0 AS passed FROM checks
"""

CONTACTS_AS_OF = f"""
WITH {VERSIONS}, instants AS (
    SELECT CAST(year || '-01-01 00:00:00+00' AS TIMESTAMPTZ) AS as_of FROM range(2023, 2026) y(year)
)
SELECT as_of, id, createdat, updatedat, hs_lead_status, lifecyclestage, crm_owner_id, crm_team_id,
    utm_campaign, last_update >= as_of AS changed_later
FROM (SELECT *, max(updatedat) OVER (PARTITION BY id) AS last_update FROM versions)
JOIN instants ON updatedat < as_of
QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY updatedat DESC) = 1
"""

LEAD_STATUS_HISTORY = f"""
WITH {VERSIONS}, islands AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedat) - row_number() OVER (
        PARTITION BY id, hs_lead_status, lifecyclestage, crm_owner_id ORDER BY updatedat
    ) AS island
    FROM versions
), periods AS (
    SELECT id, hs_lead_status, lifecyclestage, crm_owner_id, island,
        min(updatedat) AS valid_from, count(*) AS n
    FROM islands GROUP BY ALL
)
SELECT id, valid_from, lead(valid_from) OVER in_time AS valid_to,
    CAST(row_number() OVER in_time AS INTEGER) AS period_no,
    hs_lead_status, lifecyclestage, crm_owner_id, n AS versions, valid_to IS NULL AS is_current
FROM periods WINDOW in_time AS (PARTITION BY id ORDER BY valid_from)
"""


def _build_transitions_sql(column: str, label: str) -> str:
    return f"""
WITH {VERSIONS}, stays AS (
    SELECT id, updatedat, {column} FROM versions
    QUALIFY [{column}] IS DISTINCT FROM lag([{column}]) OVER (PARTITION BY id ORDER BY updatedat)
), steps AS (
    SELECT id, lag({column}) OVER in_time AS from_{label}, {column} AS to_{label},
        (epoch_us(updatedat) - epoch_us(lag(updatedat) OVER in_time)) / 3600000000 AS hours
    FROM stays WINDOW in_time AS (PARTITION BY id ORDER BY updatedat)
)
SELECT from_{label}, to_{label}, count(*) AS moves, count(DISTINCT id) AS contacts,
    count(*) / sum(count(*)) OVER (PARTITION BY from_{label}) AS move_share, avg(hours) AS avg_hours
FROM steps WHERE hours IS NOT NULL GROUP BY from_{label}, to_{label}
"""


STATUS_TRANSITIONS = _build_transitions_sql("hs_lead_status", "status")

OWNER_HANDOVERS = _build_transitions_sql("crm_owner_id", "owner")

CASE_LEAD_AT_OPENING = f"""
WITH {VERSIONS}
SELECT case_id, contact_id, opened_at, updatedat AS version_at,
    crm_owner_id, crm_team_id, utm_campaign, hs_lead_status
FROM open_cases LEFT JOIN versions ON id = contact_id AND updatedat <= opened_at
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updatedat DESC) = 1
"""

CONTACT_CHANGE_LOG = f"""
WITH {VERSIONS}, cells AS (
    FROM (
        SELECT * EXCLUDE (createdat, hs_lastmodifieddate, load_seq, loaded_at) FROM versions
    ) UNPIVOT INCLUDE NULLS (new_value FOR property_name IN (COLUMNS(* EXCLUDE (id, updatedat))))
)
SELECT id, updatedat AS changed_at, property_name, lag(new_value) OVER history AS old_value,
    new_value, lag(updatedat) OVER history AS previous_at
FROM cells
WINDOW history AS (PARTITION BY id, property_name ORDER BY updatedat)
QUALIFY previous_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""
