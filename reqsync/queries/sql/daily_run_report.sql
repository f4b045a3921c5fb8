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
), flagged AS (
    SELECT *, requisition_status = 'Open' AND req_number IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM known WHERE known.req_number = p.req_number) AS is_new
    FROM parsed p
)
SELECT export_date, count(*) AS rows_read, count(*) FILTER (is_new) AS new_rows,
       count(*) FILTER (is_new AND pay IS NULL) AS unpriced_rows,
       count(*) FILTER (is_new AND pay NOT BETWEEN 60000 AND 300000) AS pay_warnings,
       CASE WHEN new_rows = 0 THEN 'none_new' WHEN pay_warnings > 0 THEN 'ready_with_warning'
            ELSE 'ready' END AS outcome
FROM flagged GROUP BY export_date
