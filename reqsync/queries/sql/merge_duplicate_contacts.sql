WITH RECURSIVE people AS (
    SELECT DISTINCT contact_id, nullif(lower(trim(full_name, ' ')), '') AS name,
           nullif(lower(trim(email, ' ')), '') AS email
    FROM crm_contacts
), links AS (
    SELECT a.contact_id AS source, b.contact_id AS target FROM people a JOIN people b USING (name)
    UNION
    SELECT a.contact_id, b.contact_id FROM people a JOIN people b USING (email)
), reach (contact_id, member) AS (
    SELECT contact_id, contact_id FROM people
    UNION
    SELECT contact_id, target FROM reach JOIN links ON source = member
), jobs AS (
    SELECT contact_id AS member, count(*) AS jobs FROM job_ledger GROUP BY ALL
)
SELECT contact_id, min(member) AS survivor_id, count(*) AS group_size,
       coalesce(sum(jobs.jobs), 0)::BIGINT AS group_jobs
FROM reach LEFT JOIN jobs USING (member) GROUP BY contact_id
