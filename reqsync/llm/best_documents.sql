-- What queries.best_documents returns, for DuckDB.
WITH words AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(tf) OVER (PARTITION BY doc_id) AS length,
        sum(tf) OVER () AS total, count(*) OVER (PARTITION BY term) AS holders,
        count(DISTINCT doc_id) OVER () AS texts
    FROM words WHERE doc_id IS NOT NULL GROUP BY doc_id, term
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * texts + 2) / (2 * holders + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * length * texts // total)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM words WHERE item_id IS NOT NULL) JOIN postings USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
