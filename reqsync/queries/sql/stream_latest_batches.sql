WITH latest AS (
    SELECT * FROM reviewed_rows QUALIFY revision = max(revision) OVER (PARTITION BY batch_id)
)
SELECT batch_id, revision, max(saved_at) AS saved_at, count(*) AS row_count,
       count(*) FILTER (client_req_number IS NULL) AS keyless_rows,
       count(*) FILTER (record_owner IS NULL OR trim(record_owner, ' ') = '') AS ownerless_rows,
       count(*) > 500 AS over_cap
FROM latest GROUP BY batch_id, revision
