WITH owners AS (
    SELECT lower(trim(record_owner, ' ')) AS owner_key, count(*) AS mentions
    FROM reviewed_rows GROUP BY ALL
), directory AS (
    SELECT *, lower(trim(full_name, ' ')) AS user_key FROM crm_users
), unmatched AS (
    SELECT * FROM owners ANTI JOIN directory ON user_key = owner_key WHERE owner_key <> ''
), pairs AS (
    -- DuckDB counts edits in bytes, so each pair's wider characters get one-byte stand-ins.
    SELECT owner_key, user_id,
           regexp_replace(owner_key || user_key, '[[:ascii:]]', '', 'g') AS wide,
           levenshtein(translate(owner_key, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                       translate(user_key, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS distance
    FROM unmatched JOIN directory ON is_active AND abs(length(owner_key) - length(user_key)) <= 2
), nearest AS (
    SELECT * FROM pairs WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY owner_key)
)
SELECT owner_key, mentions, distance::INT AS edit_distance, min(user_id) AS user_id,
       count(user_id) AS tied_users
FROM unmatched LEFT JOIN nearest USING (owner_key)
GROUP BY ALL
