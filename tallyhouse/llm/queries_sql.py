"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), judged AS (
    SELECT *, payload_bytes >= 100 AND page_id > first_id AS is_revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN first_id END AS refers_to, url, true AS is_intact
FROM judged
"""

# Assumes that source values are bare host names.
WITHOUT_SITE_BOILERPLATE = r"""
WITH hosted AS (
    SELECT *, lower(coalesce(source, '')) AS host, string_split(text, chr(10)) AS lines,
           count(*) OVER (PARTITION BY lower(coalesce(source, ''))) AS host_pages
    FROM documents
), split AS (
    SELECT doc_id, host, host_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM hosted
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM split
), judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY host, content) AS pages,
           content <> '' AND pages >= 3 AND pages / host_pages > 0.01 AS is_boilerplate
    FROM trimmed
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_boilerplate) AS n_lines_dropped,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '')
           AS text
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(n_lines, 0)::INTEGER AS n_lines,
       coalesce(n_lines_dropped, 0)::INTEGER AS n_lines_dropped
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
