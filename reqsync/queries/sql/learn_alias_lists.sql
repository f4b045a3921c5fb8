WITH written AS (
    SELECT false AS is_user, user_id, typed_name AS text FROM name_reviews
    UNION ALL SELECT true, user_id, full_name FROM crm_users
), halves AS (
    SELECT is_user, user_id,
        regexp_extract_all(
            regexp_replace(lower(text), '(?s)\A([^,]*),(.*)', '\2 \1'), '[\p{L}''-]{2,}') AS words,
        CASE WHEN len(words) > 1 THEN words[1] END AS given,
        CASE WHEN len(words) > 1 THEN array_to_string(words[2:], ' ') ELSE words[1] END AS surname
    FROM written
), seen AS (
    -- levenshtein counts bytes, so each letter beyond ASCII borrows a capital.
    SELECT user_id, u.given, u.surname, t.given AS typed_given, t.surname AS typed_surname,
        coalesce(array_to_string(list_distinct(
            regexp_extract_all(u.surname || t.surname, '[^\x00-\x7F]')), ''), '') AS wide,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals
    FROM halves t JOIN halves u USING (user_id)
    WHERE u.is_user AND NOT t.is_user
), nicknames AS (
    SELECT given, typed_given, count(*) AS support
    FROM seen
    WHERE typed_surname = surname AND NOT starts_with(given, typed_given)
    GROUP BY given, typed_given
    QUALIFY count(*) * 10 >= sum(count(*)) OVER (PARTITION BY given)
)
SELECT 'nickname' AS kind, given, NULL AS user_id, typed_given AS alias, support FROM nicknames
UNION ALL
SELECT 'former_surname', NULL, user_id, typed_surname, count(*)
FROM seen LEFT JOIN nicknames USING (given, typed_given)
WHERE levenshtein(translate(typed_surname, wide, capitals), translate(surname, wide, capitals)) > 2
    AND (starts_with(given, typed_given) OR support IS NOT NULL)
GROUP BY user_id, typed_surname
QUALIFY count(*) * 10 >= sum(count(*)) OVER (PARTITION BY user_id)
