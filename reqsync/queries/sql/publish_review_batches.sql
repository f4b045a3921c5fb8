WITH latest AS (
    SELECT * FROM reviewed_rows QUALIFY revision = max(revision) OVER (PARTITION BY batch_id)
)
SELECT feed, run_date, batch_id, revision, client_req_number, job_name, record_owner, flsa,
       salary_high
FROM latest
