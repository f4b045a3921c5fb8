WITH known AS (
    SELECT if(length(client_req_number) > 4 AND NOT contains(client_req_number, 'R'),
              'JR_' || client_req_number, client_req_number) AS req_number FROM job_ledger
), ids AS (
    SELECT DISTINCT job_requisition_id AS id FROM feed_c WHERE job_requisition_id IS NOT NULL
), hits AS (
    SELECT id AS job_requisition_id,
           (SELECT count(*) FROM known WHERE req_number = id) AS ledger_hits,
           (SELECT count(*) FROM ids other WHERE contains(other.id, ids.id)) AS feed_hits
    FROM ids
)
SELECT *, CASE WHEN ledger_hits > 0 THEN 'known' WHEN feed_hits > 1 THEN 'shadowed'
               ELSE 'new' END AS verdict
FROM hits
