WITH names AS (
    SELECT recruiter, count(*) AS feed_rows,
           if(contains(recruiter, ','), split_part(recruiter, ',', 1), NULL) AS surname,
           nullif(regexp_extract(recruiter, ',[ ,]*([^ ,]+)', 1), '') AS given_name
    FROM feed_b WHERE recruiter IS NOT NULL GROUP BY recruiter
), counted AS (
    SELECT names.*, count(user_id) AS surname_matches,
           count(*) FILTER (lower(first_name) = lower(given_name)) AS full_matches
    FROM names LEFT JOIN crm_users ON is_active AND lower(last_name) = lower(surname)
    GROUP BY ALL
)
SELECT recruiter, surname, given_name, surname_matches, full_matches,
       CASE WHEN surname IS NULL THEN 'no_comma'
            WHEN surname_matches = 1 OR full_matches > 0 THEN 'matched'
            WHEN contains(recruiter, 'Ostrey') THEN 'override' ELSE 'unmatched' END AS verdict,
       if(verdict IN ('matched', 'override'), feed_rows, 0) AS kept_rows
FROM counted
