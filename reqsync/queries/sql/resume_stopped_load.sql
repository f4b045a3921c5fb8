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
), variants AS (
    SELECT feed, req_key, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (batch_id, revision, run_date, saved_at) FROM keyed)
    GROUP BY ALL
), outcomes AS (
    SELECT k.feed,
           CASE WHEN k.req_key IS NULL THEN 'no_key'
                WHEN known.req_key IS NOT NULL THEN 'known'
                WHEN v.variants > 1 THEN 'conflict'
                WHEN job_name IS NULL THEN 'no_name'
                WHEN row_number() OVER (PARTITION BY k.feed, k.req_key) = 1 THEN 'loaded'
                ELSE 'copy' END AS outcome
    FROM keyed k
    LEFT JOIN known ON known.key_rule = k.key_rule AND known.req_key = k.req_key
    LEFT JOIN variants v ON v.feed = k.feed AND v.req_key = k.req_key
)
SELECT feed, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
