-- The job returns the rows of latest_scores_wide, read back from the table it wrote.
SELECT * FROM ({{latest_scores_wide}})
