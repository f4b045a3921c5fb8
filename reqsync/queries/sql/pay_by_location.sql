WITH parsed AS (
    SELECT *,
           regexp_extract_all(job_location, '[\p{L}\p{N}_]+') AS words,
           regexp_extract_all(salary_range, '[0-9]+,[0-9]+') AS grouped,
           if(len(grouped) >= 2, grouped, regexp_extract_all(salary_range, '[0-9]+')) AS amounts,
           (replace(amounts[1], ',', '')::DOUBLE + replace(amounts[2], ',', '')::DOUBLE) / 2 AS pay
    FROM (SELECT DISTINCT job_req_id, job_location, salary_range FROM feed_a)
)
SELECT words[1] AS regional_area, if(words[2] = 'USA_REM', 'REMOTE', words[2]) AS state_area,
       count(*) AS offers, count(pay) AS priced_offers,
       min(pay) AS min_pay, avg(pay) AS mean_pay, max(pay) AS max_pay
FROM parsed GROUP BY ALL
