WITH known AS (
    SELECT try_cast(regexp_extract(client_req_number, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT)
               AS req_number FROM job_ledger
), keyed AS (
    SELECT *,
           try_cast(regexp_extract(requisition_number, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT)
               AS req_number
    FROM feed_b
), unloaded AS (
    SELECT *, regexp_replace(grade_code, '\.0$', '') AS grade,
           if(business_unit = 'North Campus', if(grade = '11', '11E', grade) || 'North', grade)
               AS pay_grade
    FROM keyed ANTI JOIN known USING (req_number)
    WHERE (current_phase = 'Open' AND current_state IN ('Posted', 'Unposted', 'Not Posted')
           OR current_phase = 'Job formatting' AND current_state = 'In Progress')
      AND creation_date::DATE >= export_date - 100 AND req_number IS NOT NULL
), by_surname AS (
    SELECT recruiter, u.*, count(*) OVER (PARTITION BY recruiter) AS namesakes
    FROM (SELECT DISTINCT recruiter FROM feed_b WHERE contains(recruiter, ','))
    JOIN crm_users u ON u.is_active AND lower(u.last_name) = lower(split_part(recruiter, ',', 1))
), owners AS (
    SELECT recruiter,
           if(count(*) = 1, min(full_name), regexp_extract(recruiter, '^[^ ]*( [^ ]*)?'))
               AS job_owner,
           if(count(*) = 1, min(coach), NULL) AS coach
    FROM by_surname
    WHERE namesakes = 1
       OR lower(first_name) = lower(nullif(regexp_extract(recruiter, ',[ ,]*([^ ,]+)', 1), ''))
    GROUP BY recruiter
), numeric_bands AS (
    SELECT *, try_cast(regexp_extract(sg, '^[0-9]{1,18}$') AS BIGINT) AS grade_number
    FROM pay_bands_b QUALIFY band_order = min(band_order) OVER (PARTITION BY grade_number)
)
SELECT DISTINCT export_date, req_number,
       regexp_replace(split_part(
           if(length(requisition_title) > 70, replace(requisition_title, ',', ''), requisition_title),
           '-', 1), ' $', '') || ' - ' || req_number AS job_name,
       job_owner, coach, pay_grade,
       round_even(if(e.sg IS NULL, n.min_pay, e.min_pay), 0)::BIGINT AS salary_low,
       round_even(if(e.sg IS NULL, n.mid_pay, e.mid_pay), 0)::BIGINT AS salary_high
FROM unloaded JOIN owners USING (recruiter)
LEFT JOIN pay_bands_b e ON e.sg = pay_grade
LEFT JOIN numeric_bands n
       ON n.grade_number = try_cast(regexp_extract(pay_grade, '^[0-9]{1,18}$') AS BIGINT)
