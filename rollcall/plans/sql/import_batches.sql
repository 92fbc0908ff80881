-- Update files of at most 500 rows by username order; one new and one unenrol file per school.
WITH c AS ({{roster_changes}})
SELECT school_id, username, 'update' AS file_kind,
       CAST((row_number() OVER (PARTITION BY school_id ORDER BY username COLLATE "binary") - 1) // 500 + 1 AS INTEGER) AS batch
FROM c WHERE action = 'update'
UNION ALL
SELECT school_id, username, CASE WHEN action = 'add' THEN 'new' ELSE 'unenrol' END, 1
FROM c WHERE action <> 'update'
