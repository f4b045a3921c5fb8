WITH latest AS (
    SELECT * FROM reviewed_rows QUALIFY revision = max(revision) OVER (PARTITION BY batch_id)
), known AS (
    SELECT try_cast(regexp_extract(client_req_number, '^[0-9]{1,18}$') AS BIGINT) AS req_number
    FROM job_ledger
), lines AS (
    SELECT DISTINCT * EXCLUDE (batch_id, revision, feed, run_date, saved_at),
           try_cast(regexp_extract(client_req_number, '^[0-9]{1,18}$') AS BIGINT) AS req_number
    FROM latest WHERE feed = 'a'
), resolved AS (
    SELECT *,
           coalesce(
               (SELECT min(user_id)
               FROM crm_users u WHERE lower(u.full_name) = lower(l.record_owner)),
               (SELECT min(user_id) FROM crm_users u
                WHERE ends_with(lower(u.full_name), nullif(lower(regexp_extract(l.record_owner, '[^ ]*$')), '')))
           ) AS owner_id,
           (SELECT min(contact_id) FROM crm_contacts c
            WHERE lower(c.full_name) = lower(l.hiring_manager)) AS contact_id
    FROM lines l ANTI JOIN known USING (req_number)
    QUALIFY count(*) OVER (PARTITION BY req_number) = 1
)
SELECT req_number, job_name, owner_id, contact_id,
       if(contact_id IS NULL AND regexp_matches(hiring_manager, '^[^ ]+ [^ ]'),
          lower(hiring_manager), NULL) AS new_contact,
       department_number, flsa, state_area, regional_area,
       try_cast(regexp_extract(replace(salary_high, ',', ''), '^(-?[0-9]+)(\.[0-9]+)?$', 1)
           AS BIGINT)
           AS salary_high
FROM resolved
WHERE req_number IS NOT NULL AND job_name IS NOT NULL AND owner_id IS NOT NULL
