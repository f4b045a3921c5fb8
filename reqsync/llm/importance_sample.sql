-- What queries.importance_sample returns, for DuckDB. 3988292384 is the polynomial of CRC-32.
WITH texts AS (
    SELECT doc_id, text, false AS is_target FROM documents
    UNION ALL
    SELECT NULL, text, true FROM benchmark
), words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
), spelled AS (
    SELECT word, flatten([[('0x' || pair)::BIGINT >> place & 1 FOR place IN range(8)]
        FOR pair IN regexp_extract_all(hex(word), '..')]) AS bits
    FROM (SELECT DISTINCT word FROM words)
), hashed AS (
    SELECT word, xor(4294967295, list_reduce(
        bits, lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384), 4294967295
    )) % 10000 AS bucket
    FROM spelled
), counts AS (
    SELECT bucket, count(*) FILTER (NOT is_target)::DOUBLE AS s, count(*) FILTER (is_target)::DOUBLE AS t
    FROM words JOIN hashed USING (word) GROUP BY bucket
), gains AS (
    SELECT bucket,
        floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(avg(gain)), 0)::BIGINT AS weight,
        weight + floor(-1000 * ln(-ln(
            (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT::DOUBLE + 0.5) / 4294967296
        )))::BIGINT AS score
    FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN hashed USING (word) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored WHERE n_features >= 20
    QUALIFY rank <= count(*) OVER () // 10
)
SELECT * FROM scored LEFT JOIN drawn USING (doc_id)
