WITH searches (surname_part, given_part) AS (
    VALUES ('o''fal', ''), ('marrow', ''), ('dale', 'el'), ('%', '_')
)
SELECT surname_part, given_part, employee_id, first_name, last_name
FROM searches JOIN employees
  ON contains(lower(last_name), surname_part) AND contains(lower(first_name), given_part)
