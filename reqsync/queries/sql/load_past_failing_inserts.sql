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
), lines AS (
    SELECT DISTINCT * EXCLUDE (batch_id, revision, run_date, saved_at),
           if(feed = 'b', split_part(record_owner, ',', 1), regexp_extract(record_owner, '[^ ]*$')) AS token
    FROM keyed ANTI JOIN known USING (key_rule, req_key)
    WHERE feed IN ('a', 'b', 'c')
), owned AS (
    SELECT *,
           coalesce(
               (SELECT min(user_id)
               FROM crm_users u WHERE lower(u.full_name) = lower(record_owner)),
               (SELECT min(user_id) FROM crm_users u
                WHERE ends_with(lower(u.full_name), nullif(lower(token), '')))
           ) AS owner_id
    FROM lines
), jobs AS (
    SELECT * FROM owned
    QUALIFY count(*) OVER (PARTITION BY feed, req_key) = 1
        AND req_key IS NOT NULL AND job_name IS NOT NULL AND owner_id IS NOT NULL
)
SELECT feed, req_key, if(contains(job_name, chr(10)), 'failed', 'sent') AS outcome,
       (outcome = 'sent')::BIGINT AS stored_records, (outcome = 'failed')::BIGINT AS reject_records
FROM jobs
