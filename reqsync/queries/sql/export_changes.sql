WITH listings AS (
    SELECT * FROM feed_a WHERE job_req_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY job_req_id, export_date
        ORDER BY received_at DESC, requisition_status DESC NULLS LAST, recruiter DESC NULLS LAST,
                 salary_range DESC NULLS LAST)
), cells AS (
    SELECT job_req_id, export_date,
           unnest(['requisition_status', 'recruiter', 'salary_range']) AS field_name,
           unnest([requisition_status, recruiter, salary_range]) AS new_value
    FROM listings
)
SELECT job_req_id, export_date, field_name, lag(export_date) OVER history AS previous_export,
       lag(new_value) OVER history AS old_value, new_value
FROM cells WINDOW history AS (PARTITION BY job_req_id, field_name ORDER BY export_date)
QUALIFY previous_export IS NOT NULL AND old_value IS DISTINCT FROM new_value
