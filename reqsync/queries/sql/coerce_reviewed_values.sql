WITH cells AS (
    SELECT batch_id, revision, client_req_number,
           unnest(['budgeted_start_date', 'position_number', 'salary_low', 'salary_high'])
               AS field_name,
           unnest([budgeted_start_date, position_number, salary_low, salary_high]) AS raw_value
    FROM reviewed_rows WHERE feed = 'b'
), converted AS (
    SELECT *, field_name = 'budgeted_start_date' AS is_date,
           split_part(coalesce(raw_value, '1901-01-01'), ' ', 1) AS day,
           CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_strptime(day, '%Y-%m-%d')
                WHEN regexp_full_match(day, '\d\d-\d\d-\d{4}') THEN try_strptime(day, '%m-%d-%Y')
                WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}') THEN try_strptime(day, '%m/%d/%Y')
                WHEN regexp_full_match(day, '\d\d?/\d\d?/\d\d')
                    THEN try_strptime(day[:-3] || '20' || day[-2:], '%m/%d/%Y')
           END AS as_date,
           try_cast(regexp_extract(replace(raw_value, ',', ''), '^(-?[0-9]{1,15})(\.[0-9]+)?$', 1) AS BIGINT)
               AS as_number
    FROM cells
)
SELECT batch_id, revision, client_req_number, field_name, raw_value,
       if(is_date, strftime(as_date, '%Y-%m-%d'), as_number::VARCHAR) AS new_value,
       CASE WHEN raw_value IS NULL THEN 'defaulted' WHEN new_value IS NULL THEN 'invalid'
            WHEN NOT is_date AND regexp_matches(split_part(raw_value, '.', 2), '[1-9]')
                THEN 'truncated'
            ELSE 'reformatted' END AS change_kind
FROM converted WHERE new_value IS DISTINCT FROM raw_value
