WITH keyed AS (
    SELECT *,
           try_cast(regexp_extract(requisition_number, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT)
               AS req_number
    FROM feed_b
), texts AS (
    SELECT text, split_part(text, ' ', 1) AS day, split_part(text, ' ', 2) AS clock
    FROM (SELECT requisition_creation_date AS text FROM feed_b
          UNION SELECT last_update_date FROM feed_b)
    WHERE regexp_full_match(
        text, '[^ ]+( ([01]?\d|2[0-3]):[0-5]\d| ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
), moments AS (
    SELECT text,
           CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_strptime(day, '%Y-%m-%d')
                WHEN regexp_full_match(day, '\d\d-\d\d-\d{4}') THEN try_strptime(day, '%m-%d-%Y')
                WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}') THEN try_strptime(day, '%m/%d/%Y')
                WHEN regexp_full_match(day, '\d\d?/\d\d?/\d\d')
                    THEN try_strptime(day[:-3] || '20' || day[-2:], '%m/%d/%Y')
           END::DATE + if(clock = '', '0:00', clock)::TIME AS moment
    FROM texts
), typed AS (
    SELECT keyed.*, created.moment AS created_at, updated.moment AS updated_at,
           try_cast(regexp_extract(weekly_hours, '^-?[0-9]{1,15}(\.[0-9]+)?$') AS DOUBLE) AS hours
    FROM keyed
    LEFT JOIN moments created ON created.text = requisition_creation_date
    LEFT JOIN moments updated ON updated.text = last_update_date
)
SELECT export_date, req_number,
       hiring_manager_first_name || ' ' || hiring_manager_last_name AS hiring_manager,
       current_phase || ' - ' || current_state AS req_status,
       created_at, updated_at, hours AS weekly_hours,
       (req_number IS NULL AND requisition_number IS NOT NULL)::INT
       + (created_at IS NULL AND requisition_creation_date IS NOT NULL)::INT
       + (updated_at IS NULL AND last_update_date IS NOT NULL)::INT
       + (hours IS NULL AND typed.weekly_hours IS NOT NULL)::INT AS bad_cells
FROM typed
