WITH latest AS (
    SELECT * FROM reviewed_rows QUALIFY revision = max(revision) OVER (PARTITION BY batch_id)
), cells AS (
    SELECT feed, unnest(['record_owner', 'coach', 'flsa', 'pay_grade', 'salary_high'])
               AS field_name,
           unnest([record_owner, coach, flsa, pay_grade, salary_high]) AS field_value
    FROM latest
)
SELECT feed, field_name, field_value, count(*) AS row_count,
       row_number() OVER (PARTITION BY feed, field_name ORDER BY count(*) DESC, field_value)
           AS value_rank
FROM cells WHERE field_value IS NOT NULL
GROUP BY feed, field_name, field_value
