SELECT class_id, email, count(DISTINCT student) AS student_count
FROM $enrollments_export
JOIN $contact_rows ON student = user_id
WHERE user_role = 'student'
GROUP BY ALL
