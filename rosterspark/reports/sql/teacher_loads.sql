WITH roles AS (
    SELECT trim(user_id, $SPACE) AS teacher_id, first(user_role ORDER BY row_no) AS staff_role
    FROM $staff_records
    GROUP BY 1
), teaching AS (
    SELECT class_id, user_id AS teacher_id
    FROM $enrollments_export SEMI JOIN $classes_export USING (class_id)
    WHERE user_role = 'teacher'
)
SELECT
    teacher_id,
    staff_role,
    count(DISTINCT class_id) AS class_count,
    count(user_id) AS seat_count,
    count(DISTINCT user_id) AS student_count
FROM teaching
LEFT JOIN (FROM $enrollments_export WHERE user_role = 'student') USING (class_id)
LEFT JOIN roles USING (teacher_id)
GROUP BY ALL
