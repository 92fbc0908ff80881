-- The job returns the rows of students_dim, read back from the table it wrote.
SELECT * FROM ({{students_dim}})
