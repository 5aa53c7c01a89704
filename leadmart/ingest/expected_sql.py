"""DuckDB reference queries that compute expected ingest job output from the declared sources."""

from leadmart.sql_fragments import (
    EXTRACTION_START,
    LANDED,
    QUARTER_END,
    WEEK_MICROS,
    parse_double,
    from_micros,
    listed_text,
    high_water_mark,
    utc,
    parse_bigint,
)

LISTED_FILL_CTE = """fill AS (
    SELECT page_id, record_no, count(property_value) AS n, sum(length(property_value)) AS chars
    FROM entries WHERE listed GROUP BY ALL
)"""

_COLUMN_TYPE = """CASE WHEN kind IN ('BOOLEAN', 'BIGINT', 'UBIGINT') THEN 'INT64'
    WHEN kind = 'DOUBLE' THEN 'FLOAT64' ELSE 'STRING' END"""

_SLICES_CTE = f"""slices AS (
    SELECT (low - epoch_us({EXTRACTION_START})) // {WEEK_MICROS} AS slice_no,
        low, least(low + {WEEK_MICROS}, epoch_us({QUARTER_END})) AS high
    FROM range(epoch_us({EXTRACTION_START}), epoch_us({QUARTER_END}), {WEEK_MICROS}) AS starts(low)
)"""

SLICED_LOAD_START = (
    f"coalesce({high_water_mark('contacts_search')}, {EXTRACTION_START})"
)

LOAD_CONTACTS_INFERRED = f"""
WITH {LANDED}, sample_columns AS (
    SELECT property_name, {_COLUMN_TYPE} AS column_type
    FROM entries WHERE record_no = 0 AND page_id = (SELECT min(page_id) FROM records)
), checked AS (
    SELECT page_id, record_no, count(*) AS n, bool_and(CASE column_type
        WHEN 'INT64' THEN kind = 'BOOLEAN' OR {parse_bigint("property_value")} IS NOT NULL
        WHEN 'FLOAT64' THEN {parse_double("property_value")} IS NOT NULL
        ELSE true END) AS fits
    FROM entries JOIN sample_columns USING (property_name)
    WHERE property_value IS NOT NULL GROUP BY ALL
)
SELECT page_id, record_no, id, createdat, updatedat, CAST(coalesce(n, 0) AS INTEGER) AS filled,
    greatest(mark, max(updatedat) OVER ()) AS new_mark
FROM records LEFT JOIN checked USING (page_id, record_no),
    (SELECT {high_water_mark("contacts")} AS mark)
WHERE id <> '' AND (mark IS NULL OR updatedat >= mark) AND coalesce(fits, true)
"""

LOAD_CONTACTS_FULL = f"""
WITH {LANDED}, {LISTED_FILL_CTE}
SELECT page_id, record_no, id, createdat, updatedat,
    {listed_text("email")}, {listed_text("hs_lead_status")}, {listed_text("vehicle_mileage")},
    CAST(coalesce(n, 0) AS INTEGER) AS filled, CAST(coalesce(chars, 0) AS BIGINT) AS filled_chars
FROM records LEFT JOIN fill USING (page_id, record_no)
WHERE fault IS NULL AND EXISTS (FROM contact_properties)
"""

LOAD_CONTACTS_INCREMENTAL = f"""
WITH {LANDED}
SELECT page_id, record_no, id, createdat, updatedat, modified_at AS hs_lastmodifieddate,
    CAST((epoch_us(modified_at) - epoch_us(mark)) // {WEEK_MICROS} AS INTEGER) AS slice_no,
    {listed_text("hs_lead_status")}, max(modified_at) OVER () AS new_mark
FROM records, (SELECT {SLICED_LOAD_START} AS mark)
WHERE fault IS NULL AND modified_at >= mark AND modified_at < {QUARTER_END}
    AND EXISTS (FROM contact_properties)
"""

EVOLVE_RAW_SCHEMA = f"""
WITH {LANDED}, old_counts AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (load_seq, loaded_at))) FROM contact_versions)
    ON COLUMNS(*) INTO NAME source_name VALUE old_filled
), core_counts AS (
    UNPIVOT (
        SELECT count(id) AS id, count(createdat) AS createdat, count(updatedat) AS updatedat,
            count(modified_at) AS hs_lastmodifieddate
        FROM records WHERE fault IS NULL
    ) ON COLUMNS(*) INTO NAME source_name VALUE new_filled
), new_counts AS (
    FROM core_counts
    UNION ALL
    SELECT property_name, count(property_value) FILTER (fault IS NULL)
    FROM contact_properties LEFT JOIN entries USING (property_name)
    WHERE property_name NOT IN (SELECT source_name FROM core_counts) GROUP BY ALL
)
SELECT source_name,
    CASE WHEN source_name IN ('createdat', 'updatedat', 'hs_lastmodifieddate')
         THEN 'timestamp' ELSE 'string' END AS column_type,
    CASE WHEN old_filled IS NULL THEN 'added'
         WHEN new_filled IS NULL THEN 'retired' ELSE 'kept' END AS origin,
    coalesce(old_filled, 0) AS old_filled, coalesce(new_filled, 0) AS new_filled
FROM old_counts FULL JOIN new_counts USING (source_name)
"""

QUARANTINED_RECORDS = f"""
WITH {LANDED}
SELECT page_id, record_no, id, fault AS reason,
    CASE fault WHEN 'bad_created_at' THEN created_text
               WHEN 'bad_updated_at' THEN updated_text END AS bad_value
FROM records WHERE fault IS NOT NULL
UNION ALL
SELECT page_id, NULL, NULL, CASE WHEN http_status = 200 THEN 'bad_body' ELSE 'http_error' END, NULL
FROM landed WHERE NOT readable
"""

PAGE_CURSORS = f"""
WITH {LANDED}, marks AS (SELECT page_id, max(updatedat) AS page_mark FROM records GROUP BY ALL)
SELECT page_id, pull_id, readable, CAST(len(results) AS INTEGER) AS record_count, next_after,
    next_after IS NOT NULL AS has_more, page_mark,
    max(page_mark) OVER (PARTITION BY pull_id ORDER BY page_id) AS running_mark
FROM landed LEFT JOIN marks USING (page_id)
"""

PULL_LOAD_COUNTS = f"""
WITH {LANDED}, by_page AS (
    SELECT pull_id, count(*) AS pages, count(*) FILTER (NOT readable) AS unreadable_pages,
        CAST(sum(len(results)) AS BIGINT) AS received,
        min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
    FROM landed GROUP BY ALL
), by_record AS (
    SELECT pull_id, count(*) AS n, count(DISTINCT id) AS ids,
        count(DISTINCT (id, updatedat)) AS pairs
    FROM records WHERE fault IS NULL GROUP BY ALL
)
SELECT pull_id, pages, unreadable_pages, received, coalesce(n, 0) AS accepted,
    received - accepted AS rejected, coalesce(ids, 0) AS contacts,
    coalesce(n - pairs, 0) AS repeats,
    first_fetched_at, last_fetched_at
FROM by_page LEFT JOIN by_record USING (pull_id)
"""

FOLLOW_CURSOR_CHAINS = f"""
WITH RECURSIVE {LANDED}, usable AS (
    SELECT pull_id, page_id, request_after, next_after, len(results) AS n FROM landed WHERE readable
    QUALIFY row_number() OVER (PARTITION BY pull_id, request_after ORDER BY page_id DESC) = 1
), walk AS (
    SELECT pull_id, [page_id] AS seen, next_after, n FROM usable WHERE request_after IS NULL
    UNION ALL
    SELECT walk.pull_id, list_append(seen, page_id), usable.next_after, walk.n + usable.n
    FROM walk JOIN usable ON usable.pull_id = walk.pull_id AND request_after = walk.next_after
    WHERE NOT list_contains(seen, page_id)
), ends AS (
    SELECT *, EXISTS (
        FROM usable WHERE usable.pull_id = walk.pull_id AND request_after = walk.next_after
    ) AS leads_on
    FROM walk QUALIFY row_number() OVER (PARTITION BY pull_id ORDER BY len(seen) DESC) = 1
)
SELECT pulls.pull_id,
    CASE WHEN seen IS NULL THEN 'broken' WHEN next_after IS NULL THEN 'complete'
         WHEN leads_on THEN 'loop' ELSE 'broken' END AS outcome,
    coalesce(len(seen), 0) AS pages_walked, coalesce(n, 0) AS records_walked,
    CASE WHEN NOT leads_on THEN next_after END AS resume_after,
    (SELECT count(*) FROM usable WHERE usable.pull_id = pulls.pull_id)
        - coalesce(len(seen), 0) AS pages_stranded
FROM (SELECT DISTINCT pull_id FROM contact_pages) AS pulls LEFT JOIN ends USING (pull_id)
"""

MISSED_VERSIONS = f"""
WITH {LANDED}, missed AS (
    SELECT id, updatedat, count(*) AS copies, min(page_id) AS first_page_id
    FROM records ANTI JOIN contact_versions USING (id, updatedat)
    WHERE fault IS NULL AND updatedat < {high_water_mark("contacts")} GROUP BY ALL
)
SELECT *, EXISTS (FROM contact_versions AS v WHERE v.id = missed.id) AS known_contact,
    NOT EXISTS (
        FROM contact_versions AS v WHERE v.id = missed.id AND v.updatedat > missed.updatedat
    ) AS newer_than_table
FROM missed
"""

PREVIEW_INCREMENTAL_LOAD = f"""
WITH {LANDED}, fates AS (
    SELECT (id, updatedat) AS version, CASE
        WHEN NOT EXISTS (FROM contact_properties) THEN 'no_catalogue'
        WHEN fault IS NOT NULL THEN 'rejected'
        WHEN modified_at IS NULL THEN 'no_modified_time'
        WHEN modified_at < {SLICED_LOAD_START} THEN 'behind_mark'
        WHEN modified_at >= {QUARTER_END} THEN 'after_end'
        ELSE 'due' END AS fate,
        EXISTS (
            FROM contact_versions AS v
            WHERE v.id = records.id AND v.updatedat IS NOT DISTINCT FROM records.updatedat
        ) AS is_stored
    FROM records
)
SELECT fate, count(*) AS records, count(DISTINCT version) AS versions,
    count(DISTINCT version) FILTER (NOT is_stored) AS unstored_versions
FROM fates GROUP BY fate
"""

LANDED_PROPERTY_VALUES = f"""
WITH {LANDED}
SELECT page_id, record_no, property_name, id, property_value, listed
FROM entries WHERE property_value IS NOT NULL
"""

PROPERTY_USAGE = f"""
WITH {LANDED}
SELECT property_name, count(contact_properties.property_name) > 0 AS listed,
    count(page_id) AS records_with_key, count(*) FILTER (property_value <> '') AS records_filled,
    records_filled / nullif((SELECT count(*) FROM records), 0) AS fill_rate,
    min(page_id) AS first_page_id, max(page_id) AS last_page_id
FROM entries FULL JOIN contact_properties USING (property_name) GROUP BY property_name
"""

INFER_PAGE_SCHEMAS = f"""
WITH {LANDED}, typed AS (SELECT *, {_COLUMN_TYPE} AS column_type FROM entries)
SELECT page_id, property_name, sample.column_type, CAST(count(*) FILTER (
        other.kind <> 'NULL' AND other.column_type <> sample.column_type
    ) AS INTEGER) AS disagreeing
FROM typed AS sample JOIN typed AS other USING (page_id, property_name)
WHERE sample.record_no = 0 GROUP BY ALL
"""

INFER_PROPERTY_TYPES = f"""
WITH {LANDED}
SELECT property_name, count(*) FILTER (kind = 'NULL') AS n_null,
    count(*) FILTER (kind = 'BOOLEAN') AS n_boolean,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT')) AS n_integer,
    count(*) FILTER (kind = 'DOUBLE') AS n_float, count(*) FILTER (kind = 'VARCHAR') AS n_string,
    CASE WHEN n_string > 0 OR n_null = count(*) THEN 'STRING'
         WHEN n_float > 0 THEN 'FLOAT64' ELSE 'INT64' END AS column_type
FROM entries GROUP BY property_name
"""

EXACT_PROPERTY_CARDINALITY = f"""
WITH {LANDED}
SELECT property_name, count(*) AS value_count, max(length(property_value)) AS max_length,
    count(DISTINCT property_value) AS distinct_values
FROM entries WHERE property_value IS NOT NULL GROUP BY ALL
"""

NORMALIZE_TIMESTAMPS = f"""
WITH {LANDED}
SELECT page_id, record_no, createdat, updatedat,
    CASE WHEN coalesce(modified_text, '') = '' THEN 'none' WHEN modified_at IS NULL THEN 'bad'
         WHEN regexp_full_match(modified_text, '[0-9]+') THEN 'epoch'
         ELSE 'iso' END AS modified_form,
    modified_at, CAST(floor(epoch_us(modified_at) / 1000) AS BIGINT) AS modified_ms,
    strftime({utc("modified_at")}, '%Y-%m-%dT%H:%M:%S.%fZ') AS modified_iso
FROM records
"""

SLICE_VOLUMES = f"""
WITH {_SLICES_CTE}
SELECT CAST(slice_no AS INTEGER) AS slice_no,
    {from_micros("low")} AS slice_start, {from_micros("high")} AS slice_end,
    count(id) AS row_count, count(DISTINCT id) AS contacts, count(id) > 10000 AS over_cap
FROM slices LEFT JOIN contact_versions
    ON epoch_us(hs_lastmodifieddate) >= low AND epoch_us(hs_lastmodifieddate) < high
GROUP BY slice_no, low, high
"""

SPLIT_CROWDED_SLICES = f"""
WITH RECURSIVE {_SLICES_CTE}, moments AS (
    SELECT epoch_us(hs_lastmodifieddate) AS moment FROM contact_versions
), tree AS (
    SELECT row_cap, low, high, 0 AS halvings, count(*) AS n
    FROM slices JOIN moments ON moment >= low AND moment < high,
        (VALUES (10000), (100)) caps(row_cap)
    GROUP BY ALL
    UNION ALL
    SELECT row_cap, half[1], half[2], halvings + 1, count(*)
    FROM (
        SELECT row_cap, halvings, low + (high - low) // 2000 * 1000 AS middle,
            unnest([[low, middle], [middle, high]]) AS half
        FROM tree WHERE n > row_cap AND high - low > 1000
    ) JOIN moments ON moment >= half[1] AND moment < half[2]
    GROUP BY ALL
)
SELECT row_cap, {from_micros("low")} AS slice_start, {from_micros("high")} AS slice_end,
    halvings, n AS row_count, n > row_cap AS over_cap
FROM tree WHERE n <= row_cap OR high - low = 1000
"""
