WITH priced AS (
    SELECT batch_id, revision,
           try_cast(regexp_extract(replace(salary_high, ',', ''), '^-?[0-9]{1,15}(\.[0-9]+)?$')
               AS DOUBLE)
               AS pay
    FROM reviewed_rows
)
SELECT batch_id, revision, count(*) AS row_count, count(*) FILTER (pay IS NULL) AS unpriced_rows,
       count(*) FILTER (pay < 60000) AS below_rows, count(*) FILTER (pay > 300000) AS above_rows,
       min(pay) AS min_pay, max(pay) AS max_pay, below_rows + above_rows > 0 AS has_warning
FROM priced GROUP BY batch_id, revision
