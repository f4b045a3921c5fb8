WITH known AS (
    SELECT if(length(client_req_number) > 4 AND NOT contains(client_req_number, 'R'),
              'JR_' || client_req_number, client_req_number) AS req_number FROM job_ledger
), taken AS (
    SELECT DISTINCT export_date, job_requisition_id AS req_number, job_requisition, recruiter,
           hiring_manager, compensation_grade, split_part(job_class, ' - ', 1) AS class_id
    FROM feed_c
    WHERE contains(job_requisition, '(Open)')
      AND recruiter IN ('Ilsa Quorrin (70011)[C]', 'Teodric Marvick (70012)[C]')
), unloaded AS (
    SELECT * FROM taken t ANTI JOIN known USING (req_number)
    WHERE req_number <> 'R1001' AND NOT EXISTS (
        SELECT 1 FROM taken o
        WHERE o.export_date = t.export_date AND o.req_number <> t.req_number
          AND contains(o.req_number, t.req_number))
), first_bands AS (
    SELECT * FROM pay_bands_c
    QUALIFY band_order = min(band_order) OVER (PARTITION BY compensation_grade)
), batch AS (
    SELECT DISTINCT export_date, req_number,
           regexp_replace(split_part(regexp_replace(
           array_to_string(string_split(job_requisition, '-')[1:2], ' '), '^[^ ]* ?', ''),
           '(', 1), ' $', '') || ' - ' || req_number AS job_name,
           regexp_replace(regexp_extract(recruiter, '^[^()0-9]*'), ' $', '') AS record_owner,
           regexp_replace(regexp_extract(hiring_manager, '^[^()0-9]*'), ' $', '') AS contact,
           u.compensation_grade,
           if(b.flsa IS NULL OR class_id IN ('R06', 'P13'), 'NON-EXEMPT', b.flsa) AS flsa,
           CAST(2080 * try_cast(regexp_extract(coalesce(b.mid_rate, f.mid_rate)[2:], '^-?[0-9]{1,15}(\.[0-9]+)?$')
                            AS DECIMAL(30, 12)) AS DOUBLE) AS salary_high
    FROM unloaded u
    LEFT JOIN pay_bands_c b
           ON b.compensation_grade = u.compensation_grade AND b.job_class_id = class_id
    LEFT JOIN first_bands f ON f.compensation_grade = u.compensation_grade
)
SELECT * FROM batch
QUALIFY flsa <> 'EXEMPT' OR bool_and(flsa = 'EXEMPT') OVER (PARTITION BY export_date, req_number)
