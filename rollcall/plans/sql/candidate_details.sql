-- Candidates flattened: joined tags, status words and unfinished sittings.
SELECT candidate_id, school_id, username, family_name, given_name, middle_name, dob_string, gender,
       coalesce(array_to_string(list_transform(tags, lambda t: t.name), ','), '') AS tags,
       unique_id,
       CASE WHEN enrolled = 1 THEN 'Enrolled' WHEN enrolled = 0 THEN 'Unenrolled'
            ELSE 'Pre-enrolled' END AS status,
       year_label,
       coalesce(array_to_string(list_transform(list_filter(sittings, lambda s: s.completed IS NULL),
                lambda s: concat_ws(' ', s.test_name, s.form_name)), ','), '') AS unfinished
FROM candidates
