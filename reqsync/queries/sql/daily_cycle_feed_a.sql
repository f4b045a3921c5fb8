WITH known AS (
    SELECT try_cast(regexp_extract(client_req_number, '^[0-9]{1,18}$') AS BIGINT) AS req_number
    FROM job_ledger
), keyed AS (
    SELECT *, try_cast(regexp_extract(job_req_id, '^[0-9]{1,18}$') AS BIGINT) AS req_number
    FROM feed_a
), offers AS (
    SELECT DISTINCT req_number, export_date, external_title, recruiter,
           coalesce(
               (SELECT min(user_id) FROM crm_users u WHERE lower(u.full_name) = lower(recruiter)),
               (SELECT min(user_id) FROM crm_users u
                WHERE ends_with(lower(u.full_name), nullif(lower(regexp_extract(recruiter, '[^ ]*$')), '')))
           ) AS owner_id
    FROM keyed ANTI JOIN known USING (req_number)
    WHERE requisition_status = 'Open' AND req_number IS NOT NULL
), loadable AS (
    SELECT * FROM offers
    QUALIFY count(*) OVER (PARTITION BY req_number, export_date) = 1
        AND external_title IS NOT NULL AND owner_id IS NOT NULL
), jobs AS (
    SELECT req_number, export_date AS load_date, external_title || ' - ' || req_number AS job_name,
           owner_id
    FROM loadable QUALIFY export_date = min(export_date) OVER (PARTITION BY req_number)
)
SELECT req_number, count(DISTINCT export_date) AS days_offered, load_date, job_name, jobs.owner_id
FROM offers LEFT JOIN jobs USING (req_number)
WHERE load_date IS NULL OR export_date <= load_date
GROUP BY ALL
