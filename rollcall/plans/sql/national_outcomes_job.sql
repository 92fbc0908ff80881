-- The job returns the rows of outcomes_combined, read back from the table it wrote.
SELECT * FROM ({{outcomes_combined}})
