SELECT
    school_id,
    count(*) FILTER (user_role = 'student') AS student_rows,
    count(*) FILTER (user_role = 'teacher') AS teacher_rows,
    count(DISTINCT class_id) AS class_count
FROM $enrollments_export
GROUP BY school_id
