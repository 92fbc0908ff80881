-- Add, update or unenrol per username, by membership in the roster and the portal.
WITH r AS ({{import_roster}}),
c AS (SELECT school_id, username, min(candidate_id) AS candidate_id FROM candidates GROUP BY ALL),
tl AS ({{student_tag_lists}}),
j AS (SELECT coalesce(r.school_id, c.school_id) AS school_id, coalesce(r.username, c.username) AS username,
             r.username IS NOT NULL AS in_roster, c.candidate_id, r.family_name, r.given_name,
             r.dob, r.school_year
      FROM r FULL OUTER JOIN c ON c.school_id = r.school_id AND c.username = r.username)
SELECT j.school_id, j.username,
       CASE WHEN NOT in_roster THEN 'unenrol' WHEN candidate_id IS NULL THEN 'add' ELSE 'update' END AS action,
       candidate_id, family_name, given_name, dob, school_year,
       CASE WHEN NOT in_roster THEN '' ELSE coalesce(tl.tags, '') END AS tags
FROM j LEFT JOIN tl ON tl.school_id = j.school_id AND tl.username = j.username
