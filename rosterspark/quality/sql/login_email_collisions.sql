SELECT
    lower(trim(address, $SPACE)) AS email,
    count(DISTINCT account) FILTER (is_student) AS student_count,
    count(DISTINCT account) FILTER (NOT is_student) AS staff_count
FROM (
    SELECT student_email_address AS address, student_number AS account, true AS is_student FROM student_demographic
    UNION ALL
    SELECT email_address, trim(teacher_id, $SPACE), false FROM staff_info
)
WHERE trim(address, $SPACE) <> '' AND trim(account, $SPACE) <> ''
GROUP BY email
HAVING student_count + staff_count >= 2
