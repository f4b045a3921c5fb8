WITH roles (prefix, file_role, needle) AS (
    VALUES ('inbox/a/', 'feed', 'Requisit'), ('inbox/a/', 'ledger', 'report1'),
           ('inbox/b/', 'feed', 'Output'), ('inbox/b/', 'ledger', 'report1'),
           ('inbox/c/', 'feed', 'REC - '), ('inbox/c/', 'ledger', 'report1')
), matches AS (
    SELECT folder, file_role, count(*) FILTER (contains(file_name, needle)) AS match_count,
           max({'modified_at': modified_at, 'file_name': file_name, 'file_id': file_id})
               FILTER (contains(file_name, needle)) AS newest
    FROM drop_files JOIN roles ON starts_with(folder, prefix)
    GROUP BY ALL
)
SELECT folder, file_role, match_count, newest.file_id, newest.file_name, newest.modified_at
FROM matches
