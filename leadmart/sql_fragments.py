"""Shared DuckDB SQL fragments for the queries that define each job's expected output.

Each package has an `expected_sql` module with one query per job, over views named after the
declared sources. The queries favor readability over scalability: they use full-partition windows,
cross joins and recursion where the Spark jobs must avoid them. Only tests run them.
"""

# Fixed dates that `leadmart.plans.quarter_close` uses for jobs that depend on the current time.
QUARTER_START = "DATE '2025-04-01'"
QUARTER_END = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
EXTRACTION_START = "TIMESTAMPTZ '2020-01-01 00:00:00+00'"
WEEK_MICROS = 604_800_000_000


def parse_bigint(text: str) -> str:
    """Return SQL that parses a string as a bigint, or null if invalid."""
    value = f"try_cast(trim({text}, ' ') AS BIGINT)"
    return f"(CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN {value} END)"


def parse_double(text: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    value = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    regex = r"' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *'"
    return f"(CASE WHEN regexp_full_match({text}, {regex}) AND isfinite({value}) THEN {value} END)"


def parse_iso_time(text: str) -> str:
    """Return SQL that parses an ISO date or datetime as a timestamp, or null if invalid."""
    date_re = r"\d{4}-\d\d-\d\d"
    time_re = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""try_cast(CASE
        WHEN {text} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({text}, '{date_re}') THEN {text} || ' 00:00:00+00:00'
        WHEN regexp_full_match({text}, '{date_re}{time_re}') THEN {text} || '+00:00'
        WHEN regexp_full_match({text}, '{date_re}{time_re}(Z|[+-]\d\d:[0-5]\d)') THEN {text}
    END AS TIMESTAMPTZ)"""


def parse_epoch_or_iso_time(text: str) -> str:
    """Return SQL that parses epoch milliseconds or an ISO timestamp, or null if invalid."""
    from_epoch = from_micros(f"try_cast({text} AS BIGINT) * 1000")
    is_epoch = f"regexp_full_match({text}, '[0-9]{{1,14}}')"
    return f"(CASE WHEN {is_epoch} THEN {from_epoch} ELSE {parse_iso_time(text)} END)"


def from_micros(micros: str) -> str:
    """Return SQL that converts epoch microseconds to a timestamp."""
    return f"make_timestamptz(CAST({micros} AS BIGINT))"


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def elapsed_days(start: str, end: str) -> str:
    """Return SQL for the whole 24-hour periods between two timestamps, truncated toward zero."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def hash_bucket(key: str, num_buckets: int) -> str:
    """Return SQL for the hash bucket used to assign a key to a data split."""
    return f"(CAST('0x' || md5('42:' || {key})[:8] AS BIGINT) % {num_buckets})"


def high_water_mark(state_key: str) -> str:
    """Return SQL for a load's high-water mark, or null if it has none."""
    return f"(SELECT max({parse_iso_time('high_water')}) FROM pull_state WHERE state_key = '{state_key}')"


def leads_cte(source_table: str, tiebreaker: str = "load_seq DESC") -> str:
    """Build the `leads` CTE: each contact's latest version, with its traffic channel."""
    return f"""leads AS (
    SELECT *, CASE
        WHEN contains(lower(source_traffic), 'google') THEN 'Google'
        WHEN regexp_matches(lower(source_traffic), 'fb|facebook') THEN 'Facebook'
        WHEN regexp_matches(lower(source_traffic), 'tik ?tok') THEN 'Tik Tok'
        WHEN contains(lower(source_traffic), 'youtube') THEN 'YouTube'
        WHEN contains(lower(source_traffic), 'bing') THEN 'Bing'
        WHEN contains(lower(source_traffic), 'quora') THEN 'Quora'
        WHEN contains(lower(source_traffic), 'snapchat') THEN 'Snapchat'
        WHEN contains(lower(source_traffic), 'instagram') THEN 'Instagram'
        ELSE source_traffic END AS traffic
    FROM {source_table}
    WHERE createdat IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updatedat DESC NULLS LAST, {tiebreaker}
    ) = 1
)"""


LEADS = leads_cte("contact_versions")

VERSIONS = """versions AS (
    SELECT * FROM contact_versions
    WHERE createdat IS NOT NULL AND updatedat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updatedat ORDER BY load_seq DESC) = 1
)"""

# `landed` has a row per page, `records` one per record and `entries` one per property of a record.
LANDED = f"""bodies AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document
    FROM contact_pages
), landed AS (
    SELECT * EXCLUDE (body, document),
        coalesce(json_type(document, '$.results') = 'ARRAY', false) AS readable,
        CASE WHEN readable THEN json_extract(document, '$.results[*]') ELSE [] END AS results,
        if(readable, json_extract_string(document, '$.paging.next.after'), NULL) AS next_after
    FROM bodies
), sent AS (
    SELECT page_id, pull_id, CAST(place - 1 AS INTEGER) AS record_no,
        json_extract_string(record, '$.id') AS id,
        json_extract_string(record, '$.createdAt') AS created_text,
        json_extract_string(record, '$.updatedAt') AS updated_text,
        json_extract_string(record, '$.properties.hs_lastmodifieddate') AS modified_text,
        json_extract(record, '$.properties') AS properties
    FROM (
        SELECT page_id, pull_id, unnest(results) AS record, generate_subscripts(results, 1) AS place
        FROM landed
    )
), records AS (
    SELECT *,
        {parse_iso_time("created_text")} AS createdat,
        {parse_iso_time("updated_text")} AS updatedat,
        {parse_epoch_or_iso_time("modified_text")} AS modified_at,
        CASE WHEN coalesce(id, '') = '' THEN 'missing_id'
             WHEN created_text IS NOT NULL AND createdat IS NULL THEN 'bad_created_at'
             WHEN updated_text IS NOT NULL AND updatedat IS NULL THEN 'bad_updated_at' END AS fault
    FROM sent
), entries AS (
    SELECT *, property_name IN (SELECT property_name FROM contact_properties) AS listed
    FROM (
        SELECT page_id, record_no, id, fault,
            unnest(json_keys(properties)) AS property_name,
            unnest(json_extract_string(properties, '$.*')) AS property_value,
            unnest(json_type(properties, '$.*')) AS kind
        FROM records
    )
)"""


def property_text(name: str) -> str:
    """Return SQL that extracts a property from a `records` row, aliased to the property name."""
    return f"json_extract_string(properties, '$.{name}') AS {name}"


def listed_text(name: str) -> str:
    """Return SQL that extracts a property, or null if it is not in the property catalogue."""
    return f"""CASE WHEN '{name}' IN (SELECT property_name FROM contact_properties)
        THEN json_extract_string(properties, '$.{name}') END AS {name}"""
