WITH owners AS (
    SELECT owner_id, count(*) AS open_jobs, min(loaded_at) AS oldest_loaded_at
    FROM job_ledger WHERE job_status = 'Open' GROUP BY owner_id
)
SELECT owner_id,
       CASE WHEN u.user_id IS NULL THEN 'unknown' WHEN NOT u.is_active THEN 'inactive'
            WHEN count(other.user_id) > 0 THEN 'namesake' END AS problem,
       u.full_name, open_jobs, oldest_loaded_at,
       min(other.user_id) FILTER (other.is_active) AS other_user_id
FROM owners
LEFT JOIN crm_users u ON u.user_id = owner_id
LEFT JOIN crm_users other
       ON lower(other.full_name) = lower(u.full_name) AND other.user_id <> u.user_id
GROUP BY owner_id, u.user_id, u.is_active, u.full_name, open_jobs, oldest_loaded_at
HAVING problem IS NOT NULL
