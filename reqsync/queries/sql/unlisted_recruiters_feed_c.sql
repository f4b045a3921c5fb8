WITH known AS (
    SELECT if(length(client_req_number) > 4 AND NOT contains(client_req_number, 'R'),
              'JR_' || client_req_number, client_req_number) AS req_number FROM job_ledger
)
SELECT recruiter, count(DISTINCT job_requisition_id) AS missed_requisitions,
       max(export_date) AS last_export, min(user_id) AS user_id
FROM feed_c ANTI JOIN known ON req_number = job_requisition_id
JOIN crm_users
  ON lower(full_name) = lower(regexp_replace(regexp_extract(recruiter, '^[^()0-9]*'), ' $', ''))
WHERE is_active AND contains(job_requisition, '(Open)') AND job_requisition_id IS NOT NULL
  AND recruiter NOT IN ('Ilsa Quorrin (70011)[C]', 'Teodric Marvick (70012)[C]')
GROUP BY recruiter
