WITH parsed AS (
    SELECT *, try_cast(regexp_extract(job_req_id, '^[0-9]{1,18}$') AS BIGINT) AS req_number,
           regexp_extract_all(job_location, '[\p{L}\p{N}_]+') AS words,
           regexp_extract_all(salary_range, '[0-9]+,[0-9]+') AS grouped,
           if(len(grouped) >= 2, grouped, regexp_extract_all(salary_range, '[0-9]+')) AS amounts,
           (replace(amounts[1], ',', '')::DOUBLE + replace(amounts[2], ',', '')::DOUBLE) / 2 AS pay
    FROM feed_a
)
SELECT export_date, job_req_id, job_location, salary_range, recruiter,
       concat_ws(',', if(req_number IS NULL, 'bad_key', NULL),
                 if(words[2] IS NULL, 'bad_location', NULL), if(pay IS NULL, 'bad_salary', NULL),
                 if(recruiter IS NULL, 'no_recruiter', NULL)) AS reasons
FROM parsed WHERE reasons <> ''
