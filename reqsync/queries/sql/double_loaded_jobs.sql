WITH keyed AS (
    SELECT *,
           if(length(client_req_number) > 4 AND NOT contains(client_req_number, 'R'),
              'JR_' || client_req_number, client_req_number) AS text_key,
           try_cast(regexp_extract(client_req_number, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT)
               AS number,
           if(feed = 'c', text_key, number::VARCHAR) AS req_key
    FROM job_ledger WHERE feed IS NOT NULL AND client_req_number <> ''
)
SELECT feed, req_key, count(*) AS job_count, count(DISTINCT owner_id) AS owner_count,
       first(job_id ORDER BY loaded_at, job_id) AS first_job_id, max(loaded_at) AS last_loaded_at
FROM keyed WHERE req_key IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
