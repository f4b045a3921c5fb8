WITH names AS (
    SELECT feed, person_name, count(*) AS mentions,
           nullif(lower(if(feed = 'b', split_part(person_name, ',', 1),
                           regexp_extract(person_name, '[^ ]*$'))), '') AS token
    FROM (SELECT feed, unnest([record_owner, coach]) AS person_name FROM reviewed_rows)
    WHERE person_name IS NOT NULL GROUP BY feed, person_name
), matched AS (
    SELECT *,
           (SELECT list(user_id) FROM crm_users WHERE lower(full_name) = lower(person_name))
               AS exact,
           (SELECT list(user_id) FROM crm_users WHERE ends_with(lower(full_name), token)) AS suffix
    FROM names
)
SELECT feed, person_name, mentions,
       CASE WHEN len(exact) > 0 THEN 'exact' WHEN len(suffix) > 0 THEN 'suffix'
            ELSE 'none' END AS matched_by,
       list_min(coalesce(exact, suffix)) AS user_id,
       coalesce(len(exact), len(suffix), 0) AS match_count
FROM matched
