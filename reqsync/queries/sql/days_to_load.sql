WITH listed AS (
    SELECT 'a' AS feed, export_date,
           try_cast(regexp_extract(job_req_id, '^[0-9]{1,18}$') AS BIGINT)::VARCHAR AS req_key
    FROM feed_a WHERE requisition_status = 'Open'
    UNION ALL
    SELECT 'b', export_date,
           try_cast(regexp_extract(requisition_number, '^([0-9]{1,18})(\.0)?$', 1)
               AS BIGINT)::VARCHAR
    FROM feed_b
    WHERE (current_phase = 'Open' AND current_state IN ('Posted', 'Unposted', 'Not Posted')
           OR current_phase = 'Job formatting' AND current_state = 'In Progress')
    UNION ALL
    SELECT 'c', export_date, job_requisition_id
    FROM feed_c WHERE contains(job_requisition, '(Open)')
), loaded AS (
    SELECT loaded_at, unnest(['a', 'b', 'c']) AS feed, unnest([
           try_cast(regexp_extract(client_req_number, '^[0-9]{1,18}$') AS BIGINT)::VARCHAR,
           try_cast(regexp_extract(client_req_number, '^([0-9]{1,18})(\.0)?$', 1)
               AS BIGINT)::VARCHAR,
           if(length(client_req_number) > 4 AND NOT contains(client_req_number, 'R'),
              'JR_' || client_req_number, client_req_number)]) AS req_key
    FROM job_ledger
), delays AS (
    SELECT feed, min(loaded_at)::DATE - min(export_date) AS days
    FROM listed LEFT JOIN loaded USING (feed, req_key)
    WHERE req_key IS NOT NULL GROUP BY feed, req_key
)
SELECT feed, if(days < 0, 0, days)::INT AS days_to_load, count(*) AS requisitions
FROM delays GROUP BY ALL
