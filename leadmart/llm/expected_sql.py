"""DuckDB reference queries for the expected results of the corpus jobs, where expressible in SQL."""

_LOWER_ASCII = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXT = "coalesce(text, '')"

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder
    FROM pages
), typed AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM holder AS is_revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN holder END AS refers_to
FROM typed
"""

REPEATED_LINES = f"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, md5({_TEXT}) AS content,
        string_split({_TEXT}, chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT row_no, doc_id, content, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM split
), keyed AS MATERIALIZED (
    SELECT *, trim({_LOWER_ASCII.format("line")},
        ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS line_key
    FROM lines
), frequent AS (
    SELECT line_key, true AS is_dropped FROM keyed WHERE line_key <> ''
    GROUP BY line_key HAVING count(DISTINCT (doc_id, content)) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(is_dropped) AS n_dropped,
    sha256(coalesce(
        string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE is_dropped IS NULL), ''
    )) AS kept_sha256
FROM keyed LEFT JOIN frequent USING (line_key)
GROUP BY row_no, doc_id
"""
