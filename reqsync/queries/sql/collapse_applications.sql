WITH named AS (
    SELECT *, regexp_replace(regexp_extract(hiring_manager, '^[^()0-9]*'), ' $', '') AS contact
    FROM feed_c
)
SELECT export_date, job_requisition_id, contact, supervisory_organization, compensation_grade,
       CASE WHEN contact = 'Maren Oskeld' THEN true
            WHEN contact IN ('Jory Vantell', 'Pia Lorvane') THEN false END AS group_flag,
       count(*) AS source_rows, count(DISTINCT candidate_id) AS candidates
FROM named GROUP BY ALL
