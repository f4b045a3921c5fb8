WITH latest AS (
    SELECT * FROM reviewed_rows QUALIFY revision = max(revision) OVER (PARTITION BY batch_id)
), known AS (
    SELECT try_cast(regexp_extract(client_req_number, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT)
               AS req_number FROM job_ledger
), lines AS (
    SELECT DISTINCT * EXCLUDE (batch_id, revision, feed, run_date, saved_at),
           split_part(budgeted_start_date, ' ', 1) AS day,
           try_cast(regexp_extract(client_req_number, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT)
               AS req_number
    FROM latest WHERE feed = 'b'
), resolved AS (
    SELECT *,
           coalesce(
               (SELECT min(user_id)
               FROM crm_users u WHERE lower(u.full_name) = lower(l.record_owner)),
               (SELECT min(user_id) FROM crm_users u
                WHERE ends_with(lower(u.full_name), nullif(lower(split_part(l.record_owner, ',', 1)), '')))
           ) AS owner_id,
           coalesce(
               (SELECT min(user_id) FROM crm_users u WHERE lower(u.full_name) = lower(l.coach)),
               (SELECT min(user_id) FROM crm_users u
                WHERE ends_with(lower(u.full_name), nullif(lower(split_part(l.coach, ',', 1)), '')))
           ) AS coach_id,
           (SELECT min(contact_id) FROM crm_contacts c
            WHERE lower(c.full_name) = lower(l.hiring_manager)) AS contact_id
    FROM lines l ANTI JOIN known USING (req_number)
    QUALIFY count(*) OVER (PARTITION BY req_number) = 1
)
SELECT req_number, job_name, owner_id, coach_id, contact_id,
       if(budgeted_start_date IS NULL, DATE '1901-01-01',
          CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_strptime(day, '%Y-%m-%d')
               WHEN regexp_full_match(day, '\d\d-\d\d-\d{4}') THEN try_strptime(day, '%m-%d-%Y')
               WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}') THEN try_strptime(day, '%m/%d/%Y')
               WHEN regexp_full_match(day, '\d\d?/\d\d?/\d\d')
                   THEN try_strptime(day[:-3] || '20' || day[-2:], '%m/%d/%Y')
          END::DATE) AS start_date,
       try_cast(regexp_extract(replace(position_number, ',', ''), '^(-?[0-9]+)(\.[0-9]+)?$', 1)
           AS BIGINT)
           AS position_number,
       try_cast(regexp_extract(replace(salary_high, ',', ''), '^(-?[0-9]+)(\.[0-9]+)?$', 1)
           AS BIGINT)
           AS salary_high,
       coalesce(project, ' ') AS project,
       if(record_type = 'Pipeline', NULL, coalesce(flsa, 'Non-Exempt')) AS flsa,
       CASE record_type WHEN 'RPO' THEN 'RT_STANDARD' WHEN 'Pipeline' THEN 'RT_POOL'
            ELSE record_type END AS record_type
FROM resolved
WHERE req_number IS NOT NULL AND job_name IS NOT NULL AND owner_id IS NOT NULL
