WITH latest AS (
    SELECT * FROM reviewed_rows QUALIFY revision = max(revision) OVER (PARTITION BY batch_id)
)
SELECT feed, strftime(run_date, '%Y%m%d') AS stamp,
       nullif(client_req_number, '') AS client_req_number,
       nullif(job_name, '') AS job_name,
       nullif(record_owner, '') AS record_owner,
       nullif(contact, '') AS contact,
       nullif(hiring_manager, '') AS hiring_manager,
       nullif(department_number, '') AS department_number,
       nullif(salary_high, '') AS salary_high
FROM latest WHERE feed IN ('a', 'c')
