WITH known AS (
    SELECT 'a' AS key_rule, try_cast(regexp_extract(client_req_number, '^[0-9]{1,18}$')
               AS BIGINT)::VARCHAR AS req_key
    FROM job_ledger
    UNION
    SELECT 'b', try_cast(regexp_extract(client_req_number, '^([0-9]{1,18})(\.0)?$', 1)
               AS BIGINT)::VARCHAR
    FROM job_ledger
    UNION
    SELECT 'c', if(length(client_req_number) > 4 AND NOT contains(client_req_number, 'R'),
              'JR_' || client_req_number, client_req_number)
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
SELECT k.key_rule AS feed, export_date, count(*) AS row_count,
       count(*) FILTER (k.req_key IS NULL) AS keyless_rows,
       count(DISTINCT known.req_key) AS known_keys,
       count(DISTINCT k.req_key) FILTER (known.req_key IS NULL) AS new_keys
FROM keyed k LEFT JOIN known ON known.key_rule = k.key_rule AND known.req_key = k.req_key
GROUP BY ALL
