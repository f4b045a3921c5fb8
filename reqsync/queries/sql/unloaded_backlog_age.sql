WITH known AS (
    SELECT try_cast(regexp_extract(client_req_number, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT)
               AS req_number FROM job_ledger
), keyed AS (
    SELECT *,
           try_cast(regexp_extract(requisition_number, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT)
               AS req_number
    FROM feed_b
), last_listed AS (
    SELECT *, (SELECT max(export_date) FROM feed_b) - creation_date::DATE AS age
    FROM keyed ANTI JOIN known USING (req_number)
    WHERE req_number IS NOT NULL
    QUALIFY export_date = max(export_date) OVER (PARTITION BY req_number)
)
SELECT business_unit,
       CASE WHEN age IS NULL THEN 'undated' WHEN age < 0 THEN 'future' WHEN age <= 7 THEN '0-7'
            WHEN age <= 30 THEN '8-30' WHEN age <= 100 THEN '31-100' ELSE 'expired' END AS age_band,
       count(DISTINCT req_number) AS requisitions, max(age)::INT AS oldest_days
FROM last_listed
WHERE (current_phase = 'Open' AND current_state IN ('Posted', 'Unposted', 'Not Posted')
           OR current_phase = 'Job formatting' AND current_state = 'In Progress')
GROUP BY ALL
