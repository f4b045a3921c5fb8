WITH titles AS (
    SELECT 'b' AS feed, requisition_number AS req_key, requisition_title AS raw_title,
           regexp_replace(split_part(
           if(length(requisition_title) > 70, replace(requisition_title, ',', ''), requisition_title),
           '-', 1), ' $', '') AS base_title
    FROM feed_b
    UNION
    SELECT 'c', job_requisition_id, job_requisition,
           regexp_replace(split_part(regexp_replace(
           array_to_string(string_split(job_requisition, '-')[1:2], ' '), '^[^ ]* ?', ''),
           '(', 1), ' $', '')
    FROM feed_c
)
SELECT *, base_title || ' - ' || req_key AS job_name FROM titles
