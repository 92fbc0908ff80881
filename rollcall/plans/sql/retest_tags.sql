-- Retest tags for active students without a Maths or Reading result in the last 90 days.
WITH r AS (SELECT school_id, username FROM ({{import_roster}})),
recent AS (SELECT DISTINCT school_id, username, test FROM ({{latest_scores}})
           WHERE time > TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 90 DAY),
need AS (SELECT r.*, f.test, f.tag FROM r,
         (VALUES ('Maths', 'Maths adaptive'), ('Reading', 'Reading adaptive')) f(test, tag))
SELECT school_id, username, tag FROM need
WHERE NOT EXISTS (SELECT 1 FROM recent x WHERE x.school_id = need.school_id
                  AND x.username = need.username AND x.test = need.test)
