-- The job returns the rows of results_summary, read back from the table it wrote.
SELECT * FROM ({{results_summary}})
