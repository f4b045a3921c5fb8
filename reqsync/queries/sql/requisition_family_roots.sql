WITH RECURSIVE known AS (
    SELECT try_cast(regexp_extract(client_req_number, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT)
               AS req_number FROM job_ledger
), keyed AS (
    SELECT *,
           try_cast(regexp_extract(requisition_number, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT)
               AS req_number
    FROM feed_b
), parents AS (
    SELECT req_number AS node,
           min(try_cast(regexp_extract(pipeline_requisition_number, '^([0-9]{1,18})(\.0)?$', 1)
               AS BIGINT))
               AS parent
    FROM keyed WHERE req_number IS NOT NULL GROUP BY req_number
), reach (start, node) AS (
    SELECT node, node FROM parents
    UNION
    SELECT start, parent FROM reach JOIN parents USING (node) WHERE parent IS NOT NULL
), traced AS (
    SELECT start, min(node) FILTER (parent IS NULL) AS root, count(*) - 1 AS steps
    FROM reach LEFT JOIN parents USING (node) GROUP BY start
)
SELECT start AS req_number, root AS root_number, if(root IS NULL, NULL, steps)::INT AS chain_depth,
       if(root IS NULL, NULL, EXISTS (SELECT 1 FROM known WHERE known.req_number = root))
           AS root_loaded,
       root IS NULL AS in_loop
FROM traced
