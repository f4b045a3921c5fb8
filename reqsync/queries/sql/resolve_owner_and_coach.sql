WITH named AS (
    SELECT *, regexp_extract(recruiter, '^[^ ]*( [^ ]*)?') AS short_name FROM feed_b
), by_surname AS (
    SELECT short_name, full_name, coach,
           count(*) OVER (PARTITION BY short_name) = 1
           OR lower(first_name) = lower(nullif(regexp_extract(short_name, ',[ ,]*([^ ,]+)', 1), ''))
               AS fits
    FROM (SELECT DISTINCT short_name FROM named WHERE contains(short_name, ','))
    JOIN crm_users ON is_active AND lower(last_name) = lower(split_part(short_name, ',', 1))
), candidates AS (
    SELECT short_name, count(*) FILTER (fits) AS fitting, min(full_name) FILTER (fits) AS user_name,
           min(coach) FILTER (fits) AS user_coach
    FROM by_surname GROUP BY short_name
)
SELECT export_date, requisition_number, recruiter,
       CASE WHEN contains(short_name, 'Dunmarrow') THEN 'suppressed' WHEN fitting = 1 THEN 'resolved'
            WHEN fitting IS NOT NULL THEN 'ambiguous' ELSE 'unmatched' END AS resolution,
       CASE resolution WHEN 'suppressed' THEN ' ' WHEN 'resolved' THEN user_name
            ELSE short_name END AS job_owner,
       CASE resolution WHEN 'suppressed' THEN ' ' WHEN 'resolved' THEN user_coach END AS coach
FROM named LEFT JOIN candidates USING (short_name)
