WITH RECURSIVE people AS (
    SELECT user_id,
           (SELECT min(c.user_id) FROM crm_users c WHERE lower(c.full_name) = lower(u.coach))
               AS coach_id,
           (SELECT count(*) FROM job_ledger WHERE job_status = 'Open' AND owner_id = u.user_id)
               AS open_jobs
    FROM crm_users u
), teams (user_id, member, member_jobs) AS (
    SELECT user_id, user_id, open_jobs FROM people
    UNION
    SELECT coach_id, member, member_jobs FROM teams JOIN people USING (user_id)
    WHERE coach_id IS NOT NULL
)
SELECT user_id, coach_id, count(*) AS team_size, open_jobs AS own_open_jobs,
       sum(member_jobs)::BIGINT AS team_open_jobs
FROM people JOIN teams USING (user_id) GROUP BY ALL
