SELECT class_id, student_id AS user_id, 'student' AS user_role, first(school_number ORDER BY row_no) AS school_id
FROM $subject_rows
GROUP BY class_id, student_id
