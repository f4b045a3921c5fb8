SELECT 'a' AS feed, export_date, job_req_id AS req_key, external_title AS title, recruiter,
       local_pay_grade AS pay_grade, job_region AS department_number, salary_range,
       NULL AS business_unit, NULL AS job_class
FROM feed_a
UNION ALL
SELECT 'b', export_date, requisition_number, requisition_title, recruiter, grade_code,
       department_id, NULL, business_unit, NULL
FROM feed_b
UNION ALL
SELECT DISTINCT 'c', export_date, job_requisition_id, job_requisition, recruiter,
       compensation_grade, supervisory_organization, NULL, NULL, job_class
FROM feed_c
