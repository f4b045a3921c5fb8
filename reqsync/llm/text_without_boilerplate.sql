-- What queries.text_without_boilerplate returns, for DuckDB. The sources are bare lower-case names.
WITH lines AS (
    SELECT doc_id, source, line, position, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, position)
), hosts AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
), judged AS (
    SELECT lines.*, count(DISTINCT doc_id) OVER (PARTITION BY lines.source, content) AS holders,
        content <> '' AND holders >= 3 AND holders / pages > 0.02 AS is_dropped
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
)
SELECT doc_id, documents.source, count(line) AS n_lines,
    count(line) FILTER (is_dropped) AS n_dropped_lines,
    coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_dropped), left(text, 0)) AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.source, documents.text
