WITH keyed AS (
    SELECT *, try_cast(regexp_extract(job_req_id, '^[0-9]{1,18}$') AS BIGINT) AS req_number
    FROM feed_a
), last_listed AS (
    SELECT *, max(export_date) FILTER (requisition_status = 'Open') OVER listings AS last_open
    FROM keyed WINDOW listings AS (PARTITION BY req_number)
    QUALIFY export_date = max(export_date) OVER listings
), closed AS (
    SELECT req_number, export_date AS last_export, min(requisition_status) AS last_status,
           last_open AS last_open_export
    FROM last_listed GROUP BY ALL HAVING count(*) FILTER (requisition_status = 'Open') = 0
)
SELECT job_id, req_number, owner_id, last_export, last_status, last_open_export
FROM job_ledger
JOIN closed ON req_number = try_cast(regexp_extract(client_req_number, '^[0-9]{1,18}$') AS BIGINT)
WHERE job_status = 'Open'
