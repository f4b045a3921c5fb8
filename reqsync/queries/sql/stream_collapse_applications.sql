WITH listed AS (
    SELECT *, export_date = max(export_date) OVER (PARTITION BY job_requisition_id) AS is_last
    FROM feed_c WHERE job_requisition_id IS NOT NULL
)
SELECT job_requisition_id, min(export_date) AS first_export, max(export_date) AS last_export,
       count(*) FILTER (is_last AND contains(job_requisition, '(Open)')) > 0 AS is_open,
       count(*) AS source_rows, count(DISTINCT candidate_id) AS candidates
FROM listed GROUP BY job_requisition_id
