WITH held AS (
    SELECT 'ledger' AS source, client_req_number, NULL::DATE AS export_date FROM job_ledger
    UNION SELECT 'a', job_req_id, export_date FROM feed_a
    UNION SELECT 'b', requisition_number, export_date FROM feed_b
    UNION SELECT 'c', job_requisition_id, export_date FROM feed_c
)
SELECT client_req_number,
       count(*) FILTER (source = 'ledger') > 0 AS in_ledger,
       count(*) FILTER (source = 'a') > 0 AS in_feed_a,
       count(*) FILTER (source = 'b') > 0 AS in_feed_b,
       count(*) FILTER (source = 'c') > 0 AS in_feed_c,
       max(export_date) AS last_export
FROM (SELECT DISTINCT client_req_number FROM reviewed_rows WHERE client_req_number IS NOT NULL)
LEFT JOIN held USING (client_req_number)
GROUP BY client_req_number
