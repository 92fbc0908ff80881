-- The job returns the rows of item_analysis, read back from the table it wrote.
SELECT * FROM ({{item_analysis}})
