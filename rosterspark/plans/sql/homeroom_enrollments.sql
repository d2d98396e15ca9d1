SELECT class_id, student_number AS user_id, 'student' AS user_role, first(school_number ORDER BY row_no) AS school_id
FROM $homeroom_rows
GROUP BY class_id, student_number
UNION ALL
SELECT class_id, teacher, 'teacher', school_number FROM $homeroom_openers WHERE teacher IS NOT NULL
