-- Existing portal tags containing a configured substring, once per substring.
WITH t AS (SELECT school_id, username, unnest(tags).name AS tag FROM candidates)
SELECT t.school_id, t.username, t.tag, s.substring
FROM t JOIN (VALUES ('utor'), ('xtension')) s(substring) ON contains(t.tag, s.substring)
