-- Mean of the valued half-days per school, date and student.
SELECT school_id, date, student_code, avg(value) AS rate
FROM ({{attendance_halfdays}})
WHERE value IS NOT NULL AND date IS NOT NULL AND student_code IS NOT NULL
GROUP BY school_id, date, student_code
