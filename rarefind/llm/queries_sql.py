"""DuckDB equivalents of the queries in ``queries`` that can be expressed in SQL."""

WITHOUT_BOILERPLATE = r"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents WHERE text <> ''
), lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM split
), widespread AS (
    SELECT line, true AS removed
    FROM (SELECT DISTINCT line, source FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]'))
    GROUP BY line
    HAVING count(*) >= 5
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (removed IS NULL), '')
               AS text,
           count(*) AS n_lines,
           count(removed) AS n_removed
    FROM lines LEFT JOIN widespread USING (line)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(cleaned.text, documents.text) AS text,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
