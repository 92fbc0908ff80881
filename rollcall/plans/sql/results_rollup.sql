-- Totals of all results for each of the sixteen groupings, with distinct students.
WITH f AS (SELECT *, CAST(year(time) AS INTEGER) AS year FROM ({{results_fact}}))
SELECT concat_ws(',', CASE WHEN GROUPING(school_id) = 0 THEN 'school_id' END, CASE WHEN GROUPING(year) = 0 THEN 'year' END,
                 CASE WHEN GROUPING(learning_area) = 0 THEN 'learning_area' END,
                 CASE WHEN GROUPING(type) = 0 THEN 'type' END) AS grouped_by,
       school_id, year, learning_area, type, count(*) AS results, count(result_score) AS scored_results,
       count(DISTINCT row(school_id, student_code)) AS students
FROM f GROUP BY CUBE (school_id, year, learning_area, type)
