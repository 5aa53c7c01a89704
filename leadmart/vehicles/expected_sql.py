"""Expected results of the vehicle jobs, as DuckDB queries over the declared sources."""

_KNOWN = """known AS (
    SELECT lower(trim(original_entry, ' ')) AS known_entry, line_no, make, model
    FROM vehicle_lookup WHERE known_entry <> '' AND make IS NOT NULL AND model IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY known_entry ORDER BY line_no) = 1
)"""


def standardized(cases_table: str) -> str:
    """Build the `standardized` CTE, which applies the lookup's make and model to each case."""
    return f"""{_KNOWN}, standardized AS (
    SELECT c.* EXCLUDE (make, model),
        coalesce(known.make, c.make) AS make, coalesce(known.model, c.model) AS model,
        known_entry IS NOT NULL AS matched,
        matched AND [known.make, known.model] IS DISTINCT FROM [c.make, c.model] AS changed
    FROM {cases_table} AS c LEFT JOIN known ON known_entry = lower(trim(vehicle_entry, ' '))
)"""


NORMALIZE_VEHICLES = f"""
WITH {standardized("settlements")}
SELECT row_id, vehicle_entry, make, model, matched, changed FROM standardized
"""

# DuckDB computes edit distance in bytes. Both strings are lowercase, so each pair's multibyte
# characters can safely be mapped to uppercase ASCII letters.
SUGGEST_LOOKUP_ENTRIES = f"""
WITH {_KNOWN}, missed AS (
    SELECT lower(trim(vehicle_entry, ' ')) AS entry, count(*) AS cases
    FROM (SELECT vehicle_entry FROM settlements UNION ALL SELECT vehicle_entry FROM open_cases)
    WHERE entry <> '' AND entry NOT IN (SELECT known_entry FROM known) GROUP BY ALL
), pairs AS (
    SELECT entry, known.*, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS spare, coalesce(array_to_string(
        list_distinct(regexp_extract_all(entry || known_entry, '[^[:ascii:]]')), ''
    ), '') AS wide
    FROM missed, known WHERE abs(length(entry) - length(known_entry)) <= 3
), nearest AS (
    SELECT *,
        levenshtein(translate(entry, wide, spare), translate(known_entry, wide, spare)) AS edits
    FROM pairs WHERE edits <= 3
    QUALIFY row_number() OVER (PARTITION BY entry ORDER BY edits, line_no) = 1
)
SELECT entry, cases, known_entry AS suggested_entry, CAST(edits AS INTEGER) AS edit_distance,
    make, model
FROM missed LEFT JOIN nearest USING (entry)
"""
