SELECT class_id, user_id, user_role, first(school_id ORDER BY priority) AS school_id
FROM (
    SELECT *, 1 AS priority FROM $homeroom_enrollments
    UNION ALL SELECT *, 2 FROM $subject_student_enrollments
    UNION ALL SELECT *, 3 FROM $blend_teacher_enrollments
    UNION ALL SELECT *, 4 FROM $subject_teacher_enrollments
)
WHERE EXISTS (FROM $schedule_extract)
GROUP BY class_id, user_id, user_role
