WITH latest AS (
    SELECT * FROM reviewed_rows QUALIFY revision = max(revision) OVER (PARTITION BY batch_id)
), known AS (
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
    SELECT *, if(feed IN ('a', 'b'), feed, 'c') AS key_rule,
           CASE feed
               WHEN 'a' THEN try_cast(regexp_extract(client_req_number, '^[0-9]{1,18}$')
                   AS BIGINT)::VARCHAR
               WHEN 'b' THEN try_cast(regexp_extract(client_req_number, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT)::VARCHAR
               ELSE client_req_number
           END AS req_key
    FROM latest
)
SELECT batch_id, revision, count(*) AS row_count, count(*) FILTER (k.req_key IS NULL)
           AS keyless_rows,
       count(known.req_key) AS loaded_rows,
       CASE loaded_rows WHEN row_count THEN 'loaded' WHEN 0 THEN 'not_loaded'
            ELSE 'rows_failed' END AS outcome
FROM keyed k LEFT JOIN known ON known.key_rule = k.key_rule AND known.req_key = k.req_key
GROUP BY batch_id, revision
