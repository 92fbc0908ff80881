-- Class memberships with their class's name, faculty and teacher; unknown classes dropped.
SELECT e.school_id, e.student_code, e.class_id, e.class_code, c.name AS class_name, c.faculty_name,
       c.manager_code AS teacher, e.academic_group, e.start, e.finish
FROM enrolments e JOIN classes c ON c.school_id = e.school_id AND c.class_id = e.class_id
