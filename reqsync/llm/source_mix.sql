-- What queries.source_mix returns, for DuckDB. The level is the highest that results from clamping
-- the sources that fill up first, however many of them.
WITH sized AS (
    SELECT doc_id, coalesce('named ' || source, 'unnamed') AS source,
        len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT *, (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER earlier, 0))
        / (sum(weight) OVER () - coalesce(sum(weight) OVER earlier, 0)) AS level
    FROM sources
    WINDOW earlier AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), targets AS (
    SELECT *, least(weight * max(level) OVER (), 3 * source_size)::DOUBLE AS target,
        coalesce(floor(target / nullif(source_size, 0)), 0)::BIGINT AS whole
    FROM levels
)
SELECT doc_id, size, source_size, target,
    size * (whole + (
        sum(size) OVER (PARTITION BY source ORDER BY sha256('2024:' || doc_id || ':' || size)) - size / 2
            < target - whole * source_size
    )::BIGINT) AS taken
FROM sized JOIN targets USING (source)
