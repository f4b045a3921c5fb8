WITH latest AS (
    SELECT * FROM reviewed_rows QUALIFY revision = max(revision) OVER (PARTITION BY batch_id)
)
SELECT batch_id, count(*) AS row_count, count(*) > 500 AS is_blocked,
       if(count(*) > 500, 0, count(*)) AS published_rows
FROM latest WHERE feed = 'b' GROUP BY batch_id
