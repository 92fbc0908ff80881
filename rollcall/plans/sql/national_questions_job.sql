-- The job returns the rows of question_summary, read back from the table it wrote.
SELECT * FROM ({{question_summary}})
