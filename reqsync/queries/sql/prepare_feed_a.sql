WITH known AS (
    SELECT try_cast(regexp_extract(client_req_number, '^[0-9]{1,18}$') AS BIGINT) AS req_number
    FROM job_ledger
), parsed AS (
    SELECT *, try_cast(regexp_extract(job_req_id, '^[0-9]{1,18}$') AS BIGINT) AS req_number,
           regexp_extract_all(job_location, '[\p{L}\p{N}_]+') AS words,
           regexp_extract_all(salary_range, '[0-9]+,[0-9]+') AS grouped,
           if(len(grouped) >= 2, grouped, regexp_extract_all(salary_range, '[0-9]+')) AS amounts,
           (replace(amounts[1], ',', '')::DOUBLE + replace(amounts[2], ',', '')::DOUBLE) / 2 AS pay
    FROM feed_a
)
SELECT export_date, req_number, external_title || ' - ' || req_number AS job_name,
       CASE WHEN contains(recruiter, 'Brandeth') THEN 'Orla Brandeth'
            WHEN contains(recruiter, 'Tesk') THEN 'Nilo Tesk'
            ELSE recruiter END AS record_owner,
       job_region AS department_number, hiring_manager_comment AS contact,
       words[1] AS regional_area, if(words[2] = 'USA_REM', 'REMOTE', words[2]) AS state_area,
       'Exempt' AS flsa, local_pay_grade AS pay_grade, pay AS salary_high, hiring_manager
FROM parsed ANTI JOIN known USING (req_number)
WHERE requisition_status = 'Open' AND req_number NOT IN (100000007, 100000011)
  AND len(words) >= 2 AND pay IS NOT NULL AND recruiter IS NOT NULL
