WITH known AS (
    SELECT try_cast(regexp_extract(client_req_number, '^[0-9]{1,18}$') AS BIGINT) AS req_number
    FROM job_ledger
), keyed AS (
    SELECT *, try_cast(regexp_extract(job_req_id, '^[0-9]{1,18}$') AS BIGINT) AS req_number
    FROM feed_a
)
SELECT req_number, export_date, external_title || ' - ' || req_number AS job_name, recruiter
FROM keyed ANTI JOIN known USING (req_number)
WHERE requisition_status = 'Open' AND external_title IS NOT NULL AND req_number IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY req_number ORDER BY received_at, export_date, external_title, recruiter NULLS FIRST)
