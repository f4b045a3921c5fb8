WITH known AS (
    SELECT 'a' AS key_rule, try_cast(regexp_extract(client_req_number, '^[0-9]{1,18}$')
               AS BIGINT)::VARCHAR AS req_key, loaded_at
    FROM job_ledger
    UNION
    SELECT 'b', try_cast(regexp_extract(client_req_number, '^([0-9]{1,18})(\.0)?$', 1)
               AS BIGINT)::VARCHAR, loaded_at
    FROM job_ledger
    UNION
    SELECT 'c', if(length(client_req_number) > 4 AND NOT contains(client_req_number, 'R'),
              'JR_' || client_req_number, client_req_number), loaded_at
    FROM job_ledger
), keyed AS (
    SELECT 'a' AS key_rule, export_date,
           try_cast(regexp_extract(job_req_id, '^[0-9]{1,18}$') AS BIGINT)::VARCHAR AS req_key
    FROM feed_a
    UNION ALL
    SELECT 'b', export_date,
           try_cast(regexp_extract(requisition_number, '^([0-9]{1,18})(\.0)?$', 1)
               AS BIGINT)::VARCHAR
    FROM feed_b
    UNION ALL
    SELECT 'c', export_date, job_requisition_id FROM feed_c
)
SELECT key_rule AS feed, export_date, req_key, count(*) AS row_count
FROM keyed
WHERE req_key IS NOT NULL AND NOT EXISTS (
    SELECT * FROM known
    WHERE known.key_rule = keyed.key_rule AND known.req_key = keyed.req_key
        AND loaded_at::DATE < export_date
)
GROUP BY ALL
