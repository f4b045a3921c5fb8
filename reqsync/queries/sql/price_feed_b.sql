WITH graded AS (
    SELECT DISTINCT requisition_number, business_unit, grade_code,
           regexp_replace(grade_code, '\.0$', '') AS grade,
           if(business_unit = 'North Campus', if(grade = '11', '11E', grade) || 'North', grade)
               AS pay_grade
    FROM feed_b
), numeric_bands AS (
    SELECT *, try_cast(regexp_extract(sg, '^[0-9]{1,18}$') AS BIGINT) AS grade_number
    FROM pay_bands_b QUALIFY band_order = min(band_order) OVER (PARTITION BY grade_number)
)
SELECT requisition_number, business_unit, grade_code, pay_grade,
       if(business_unit = 'North Campus', 'North', NULL) AS project,
       CASE WHEN e.sg IS NOT NULL THEN 'exact' WHEN n.sg IS NOT NULL THEN 'numeric'
            ELSE 'none' END AS matched_by,
       coalesce(e.band_order, n.band_order) AS band_order,
       round_even(if(e.sg IS NULL, n.min_pay, e.min_pay), 0)::BIGINT AS salary_low,
       round_even(if(e.sg IS NULL, n.mid_pay, e.mid_pay), 0)::BIGINT AS salary_high
FROM graded
LEFT JOIN pay_bands_b e ON e.sg = pay_grade
LEFT JOIN numeric_bands n
       ON n.grade_number = try_cast(regexp_extract(pay_grade, '^[0-9]{1,18}$') AS BIGINT)
