WITH spanned AS (
    SELECT *, min(revision) OVER batch AS lowest, max(revision) OVER batch AS highest
    FROM reviewed_rows WINDOW batch AS (PARTITION BY batch_id)
), versions AS (
    SELECT batch_id, client_req_number, revision = highest AS is_last,
           list(DISTINCT flsa ORDER BY flsa) AS flsa,
           list(DISTINCT job_name ORDER BY job_name) AS job_name,
           list(DISTINCT record_owner ORDER BY record_owner) AS record_owner,
           list(DISTINCT salary_high ORDER BY salary_high) AS salary_high
    FROM spanned
    WHERE lowest < highest AND revision IN (lowest, highest) AND client_req_number IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT batch_id, client_req_number,
           CASE WHEN o.is_last IS NULL THEN 'added' WHEN n.is_last IS NULL THEN 'removed'
                ELSE 'changed' END AS edit_kind,
           concat_ws(',',
                     if(o.flsa IS DISTINCT FROM n.flsa, 'flsa', NULL),
                     if(o.job_name IS DISTINCT FROM n.job_name, 'job_name', NULL),
                     if(o.record_owner IS DISTINCT FROM n.record_owner, 'record_owner', NULL),
                     if(o.salary_high IS DISTINCT FROM n.salary_high, 'salary_high', NULL))
                         AS fields
    FROM (SELECT * FROM versions WHERE NOT is_last) o
    FULL JOIN (SELECT * FROM versions WHERE is_last) n USING (batch_id, client_req_number)
)
SELECT batch_id, client_req_number, edit_kind, if(edit_kind = 'changed', fields, NULL)
           AS changed_fields
FROM compared WHERE fields <> ''
