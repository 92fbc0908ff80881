-- Active students in the portal import layout; passwords are never filled.
SELECT school_id, student_code AS username, student_code AS unique_id, last_name AS family_name,
       first_name AS given_name, strftime(date_of_birth, '%d-%m-%Y') AS dob, gender,
       year_level AS school_year, CAST(NULL AS VARCHAR) AS password
FROM ({{students_dim}}) WHERE status = 'Active'
