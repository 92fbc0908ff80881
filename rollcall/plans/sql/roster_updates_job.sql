-- The job returns the rows of roster_changes, read back from the table it wrote.
SELECT * FROM ({{roster_changes}})
