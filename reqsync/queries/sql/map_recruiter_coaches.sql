WITH assignments AS (
    SELECT DISTINCT requisition_number, regexp_extract(recruiter, '^[^ ]*( [^ ]*)?') AS owner
    FROM feed_b WHERE requisition_number IS NOT NULL
), mapped AS (
    SELECT *, count(*) OVER (PARTITION BY feed_name) AS lines FROM coach_map
)
SELECT coach, count(*) AS mapped_rows, count(DISTINCT requisition_number) AS requisitions,
       count(DISTINCT owner) AS recruiters, count(*) FILTER (lines > 1) AS multiplied_rows
FROM assignments LEFT JOIN mapped ON feed_name = owner
GROUP BY coach
