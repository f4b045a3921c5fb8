WITH known AS (
    SELECT try_cast(regexp_extract(client_req_number, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT)
               AS req_number FROM job_ledger
), keyed AS (
    SELECT *,
           try_cast(regexp_extract(requisition_number, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT)
               AS req_number
    FROM feed_b
), tested AS (
    SELECT export_date, keyed.req_number,
           (current_phase = 'Open' AND current_state IN ('Posted', 'Unposted', 'Not Posted')
           OR current_phase = 'Job formatting' AND current_state = 'In Progress') AS is_open,
           is_open AND keyed.req_number IS NOT NULL AS has_key,
           has_key AND loaded.req_number IS NULL AS is_new,
           is_new AND creation_date::DATE >= export_date - 100 AS is_recent,
           is_recent AND contains(recruiter, ',') AS has_comma
    FROM keyed LEFT JOIN (SELECT DISTINCT *
    FROM known) loaded ON loaded.req_number = keyed.req_number
)
SELECT export_date, count(*) AS rows_read, count(*) FILTER (is_open) AS with_status,
       count(*) FILTER (has_key) AS with_key, count(*) FILTER (is_new) AS not_in_ledger,
       count(*) FILTER (is_recent) AS recent, count(*) FILTER (has_comma) AS with_comma,
       count(DISTINCT req_number) FILTER (has_comma) AS distinct_keys, distinct_keys = 0 AS is_empty
FROM tested GROUP BY export_date
