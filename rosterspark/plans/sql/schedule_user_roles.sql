SELECT
    row_no,
    CASE user_role WHEN 'teacher' THEN teacher_id WHEN 'student' THEN student_id ELSE 'UNKNOWN_ID' END AS user_id,
    user_role
FROM (
    SELECT
        *,
        CASE
            WHEN trim(teacher_id, $SPACE) <> '' THEN 'teacher'
            WHEN trim(student_id, $SPACE) <> '' THEN 'student'
            ELSE 'unknown'
        END AS user_role
    FROM student_schedule
)
