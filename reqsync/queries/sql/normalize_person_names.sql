WITH names AS (
    SELECT 'a' AS feed, recruiter AS raw_name,
           CASE WHEN contains(recruiter, 'Brandeth') THEN 'Orla Brandeth'
                WHEN contains(recruiter, 'Tesk') THEN 'Nilo Tesk' ELSE recruiter END AS clean_name
    FROM feed_a
    UNION ALL
    SELECT 'b', recruiter, regexp_extract(recruiter, '^[^ ]*( [^ ]*)?') FROM feed_b
    UNION ALL
    SELECT 'c', recruiter,
           if(recruiter = 'Teodric Marvick (70012)[C]', 'Teo Marvick',
              regexp_replace(regexp_extract(recruiter, '^[^()0-9]*'), ' $', ''))
    FROM feed_c
)
SELECT feed, raw_name, clean_name,
       if(contains(clean_name, ','), nullif(regexp_extract(clean_name, ',[ ,]*([^ ,]+)', 1), ''),
          nullif(split_part(clean_name, ' ', 1), '')) AS first_name,
       nullif(if(contains(clean_name, ','), split_part(clean_name, ',', 1),
                 split_part(clean_name, ' ', 2)), '') AS last_name,
       count(*) AS row_count
FROM names WHERE raw_name IS NOT NULL
GROUP BY ALL
