-- The job returns the rows of writing_scores, read back from the table it wrote.
SELECT * FROM ({{writing_scores}})
