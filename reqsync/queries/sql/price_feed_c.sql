WITH graded AS (
    SELECT DISTINCT job_requisition_id, compensation_grade,
           string_split(job_class, ' - ')[1] AS job_class_id
    FROM feed_c
), first_bands AS (
    SELECT * FROM pay_bands_c
    QUALIFY band_order = min(band_order) OVER (PARTITION BY compensation_grade)
), priced AS (
    SELECT g.*, b.band_order,
           CASE WHEN b.mid_rate IS NOT NULL THEN 'band' WHEN f.mid_rate IS NOT NULL THEN 'grade'
                ELSE 'none' END AS rate_source,
           CAST(2080 * try_cast(regexp_extract(coalesce(b.mid_rate, f.mid_rate)[2:], '^-?[0-9]{1,15}(\.[0-9]+)?$')
                            AS DECIMAL(30, 12)) AS DOUBLE) AS salary_high,
           if(b.flsa IS NULL OR g.job_class_id IN ('R06', 'P13'), 'NON-EXEMPT', b.flsa) AS flsa
    FROM graded g
    LEFT JOIN pay_bands_c b
           ON b.compensation_grade = g.compensation_grade AND b.job_class_id = g.job_class_id
    LEFT JOIN first_bands f ON f.compensation_grade = g.compensation_grade
)
SELECT *, flsa = 'EXEMPT' AND job_requisition_id IS NOT NULL
          AND bool_or(flsa <> 'EXEMPT') OVER (PARTITION BY job_requisition_id) AS superseded
FROM priced
