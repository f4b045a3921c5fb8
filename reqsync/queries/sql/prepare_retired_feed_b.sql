WITH known AS (
    SELECT try_cast(regexp_extract(client_req_number, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT)
               AS req_number FROM job_ledger
), keyed AS (
    SELECT *,
           try_cast(regexp_extract(requisition_number, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT)
               AS req_number
    FROM feed_b
), unloaded AS (
    SELECT *, if(salary_grade = '', 'NO DATA', regexp_extract(salary_grade, '[^ ]*$')) AS grade,
           if(business_unit = 'North Campus', if(grade = '11', '11E', grade) || 'North', grade)
               AS pay_grade,
           CASE WHEN contains(recruiter, 'Dunmarrow') THEN NULL
                WHEN contains(recruiter, 'Ostrey') THEN 'Sabra Kelvane'
                ELSE regexp_extract(recruiter, '^[^ ]*( [^ ]*)?') END AS job_owner
    FROM keyed ANTI JOIN known USING (req_number)
    WHERE (current_phase = 'Open' AND current_state IN ('Posted', 'Unposted', 'Not Posted')
           OR current_phase = 'Job formatting' AND current_state = 'In Progress')
      AND creation_date::DATE >= export_date - 100 AND req_number IS NOT NULL
      AND recruiter IS DISTINCT FROM 'Wenna Tolvern'
), payroll AS (
    SELECT job_owner,
           if(count(*) = 1, min(employee_id), min(employee_id) FILTER (
               contains(lower(first_name), lower(split_part(job_owner, ' ', 1))))) AS employee_id
    FROM (SELECT DISTINCT job_owner FROM unloaded)
    JOIN employees ON contains(lower(last_name), nullif(lower(split_part(job_owner, ' ', 2)), ''))
    GROUP BY job_owner
), batch AS (
    SELECT DISTINCT export_date, req_number, job_owner, employee_id, pay_grade,
           round_even(min_pay, 0)::BIGINT AS salary_low,
           round_even(mid_pay, 0)::BIGINT AS salary_high
    FROM unloaded LEFT JOIN payroll USING (job_owner) LEFT JOIN pay_bands_b ON sg = pay_grade
)
SELECT export_date, req_number, job_owner, employee_id, coach, pay_grade, salary_low, salary_high
FROM batch LEFT JOIN coach_map ON feed_name = job_owner
