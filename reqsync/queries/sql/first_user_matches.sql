WITH tokens AS (
    SELECT DISTINCT nullif(lower(regexp_extract(recruiter, '[^ ]*$')), '') AS token FROM feed_a
)
SELECT token, (row_number() OVER (PARTITION BY token ORDER BY user_id))::INT AS match_rank,
       user_id, full_name, count(*) OVER (PARTITION BY token) AS match_count
FROM tokens JOIN crm_users ON ends_with(lower(full_name), token)
QUALIFY match_rank <= 5
