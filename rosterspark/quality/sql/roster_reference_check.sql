SELECT check_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'enrollment_class' AS check_name, class_id AS missing_id
    FROM $enrollments_export ANTI JOIN $classes_export USING (class_id)
    UNION ALL
    SELECT 'enrollment_student', user_id
    FROM $enrollments_export ANTI JOIN $students_export USING (user_id)
    WHERE user_role = 'student'
    UNION ALL
    SELECT 'enrollment_teacher', user_id
    FROM $enrollments_export ANTI JOIN $staff_export USING (user_id)
    WHERE user_role = 'teacher'
    UNION ALL
    SELECT 'family_student', student_user_id
    FROM $family_export ANTI JOIN $students_export ON user_id = student_user_id
)
GROUP BY ALL
