SELECT
    email,
    nullif(trim(first(first_name ORDER BY row_no), $SPACE), '') AS first_name,
    nullif(trim(first(last_name ORDER BY row_no), $SPACE), '') AS last_name,
    count(DISTINCT student) AS student_count,
    count(DISTINCT user_id) AS current_student_count
FROM $contact_rows
LEFT JOIN (SELECT DISTINCT user_id FROM $students_export WHERE enroll_status <> 'Inactive') ON user_id = student
GROUP BY email
