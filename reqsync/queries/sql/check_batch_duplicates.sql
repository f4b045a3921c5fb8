WITH lines AS (
    SELECT * EXCLUDE (feed, run_date, saved_at), count(*) AS copies FROM reviewed_rows GROUP BY ALL
)
SELECT batch_id, revision, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
       count(DISTINCT [client_req_number]) AS distinct_keys,
       distinct_keys <> distinct_rows AS has_warning
FROM lines GROUP BY batch_id, revision
