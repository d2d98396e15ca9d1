WITH current_seats AS (
    FROM $enrollments_export
    WHERE user_role = 'student'
        AND user_id IN (SELECT user_id FROM $students_export WHERE enroll_status <> 'Inactive')
)
FROM current_seats
UNION ALL
FROM $enrollments_export
WHERE user_role = 'teacher'
    AND class_id IN (SELECT class_id FROM current_seats)
    AND user_id IN (SELECT trim(teacher_id, $SPACE) FROM staff_info)
