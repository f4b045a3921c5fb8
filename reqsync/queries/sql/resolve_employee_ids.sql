WITH names AS (
    SELECT DISTINCT recruiter, regexp_extract_all(lower(recruiter), '[^ ]+') AS words
    FROM feed_b WHERE recruiter IS NOT NULL
), pairs AS (
    SELECT *, contains(lower(first_name), words[1]) AS is_full
    FROM names LEFT JOIN employees ON contains(lower(last_name), words[2])
)
SELECT recruiter, count(last_name) AS surname_matches, count(*) FILTER (is_full) AS full_matches,
       if(count(last_name) = 1, min(employee_id), min(employee_id) FILTER (is_full)) AS employee_id
FROM pairs GROUP BY recruiter
