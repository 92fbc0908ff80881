-- Latest Maths, Reading and Science scores as one row per student.
WITH l AS ({{latest_scores}})
SELECT school_id, username,
  max(time) FILTER (WHERE test = 'Maths') AS maths_time,
  max(year_level) FILTER (WHERE test = 'Maths') AS maths_year_level,
  max(scale_score) FILTER (WHERE test = 'Maths') AS maths_scale_score,
  max(category) FILTER (WHERE test = 'Maths') AS maths_category,
  max(time) FILTER (WHERE test = 'Reading') AS reading_time,
  max(year_level) FILTER (WHERE test = 'Reading') AS reading_year_level,
  max(scale_score) FILTER (WHERE test = 'Reading') AS reading_scale_score,
  max(category) FILTER (WHERE test = 'Reading') AS reading_category,
  max(time) FILTER (WHERE test = 'Science') AS science_time,
  max(year_level) FILTER (WHERE test = 'Science') AS science_year_level,
  max(scale_score) FILTER (WHERE test = 'Science') AS science_scale_score,
  max(category) FILTER (WHERE test = 'Science') AS science_category
FROM l
GROUP BY school_id, username
