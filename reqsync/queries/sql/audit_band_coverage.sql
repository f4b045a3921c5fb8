WITH used AS (
    SELECT 'b' AS feed,
           if(business_unit = 'North Campus', if(grade = '11', '11E', grade) || 'North', grade)
               AS pay_grade,
           '' AS job_class_id, requisition_number AS req_key
    FROM (SELECT *, regexp_replace(grade_code, '\.0$', '') AS grade FROM feed_b)
    UNION ALL
    SELECT 'c', compensation_grade, string_split(job_class, ' - ')[1], job_requisition_id
    FROM feed_c
), bands AS (
    SELECT 'b' AS feed, sg AS pay_grade, '' AS job_class_id, count(*) AS lines,
           count(mid_pay) AS midpoints
    FROM pay_bands_b GROUP BY sg
    UNION ALL
    SELECT 'c', compensation_grade, job_class_id, count(*), count(mid_rate)
    FROM pay_bands_c GROUP BY compensation_grade, job_class_id
)
SELECT feed, pay_grade, job_class_id,
       CASE WHEN lines IS NULL THEN 'missing' WHEN lines > 1 THEN 'multiple'
            WHEN midpoints = 0 THEN 'no_midpoint' END AS problem,
       coalesce(lines, 0) AS band_count, count(*) AS feed_rows,
       count(DISTINCT req_key) AS requisitions
FROM used LEFT JOIN bands USING (feed, pay_grade, job_class_id)
WHERE pay_grade IS NOT NULL AND job_class_id IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL
