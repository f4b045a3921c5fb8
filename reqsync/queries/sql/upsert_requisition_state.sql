WITH keyed AS (
    SELECT *,
           try_cast(regexp_extract(requisition_number, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT)
               AS req_number
    FROM feed_b
)
SELECT req_number, current_phase, current_state, recruiter, grade_code,
       min(export_date) OVER (PARTITION BY req_number) AS first_export, export_date AS last_export
FROM keyed WHERE req_number IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY req_number
    ORDER BY export_date DESC, received_at DESC, current_phase DESC NULLS LAST,
             current_state DESC NULLS LAST, recruiter DESC NULLS LAST, grade_code DESC NULLS LAST)
