WITH inactive AS (
    SELECT user_id FROM $students_export GROUP BY user_id HAVING bool_and(enroll_status = 'Inactive')
)
SELECT
    class_id,
    classes.school_id,
    CASE
        WHEN class_id IN (SELECT class_id FROM $homeroom_classes) THEN 'homeroom'
        WHEN class_id IN (SELECT class_id FROM $blended_classes) THEN 'blend'
        ELSE 'section'
    END AS class_kind,
    count(enrolled.user_id) FILTER (user_role = 'student') AS student_count,
    count(enrolled.user_id) FILTER (user_role = 'teacher') AS teacher_count,
    count(inactive.user_id) FILTER (user_role = 'student') AS inactive_count,
    (rank() OVER (PARTITION BY classes.school_id ORDER BY student_count DESC))::INT AS size_rank
FROM $classes_export AS classes
LEFT JOIN $enrollments_export AS enrolled USING (class_id)
LEFT JOIN inactive ON inactive.user_id = enrolled.user_id
GROUP BY class_id, classes.school_id
