SELECT
    ['school_grade', 'school', 'grade', 'all'][grouping(school_code, grade) + 1] AS total_level,
    school_code,
    grade,
    count(DISTINCT user_id) FILTER (enroll_status = 'Active') AS active_count,
    count(DISTINCT user_id) FILTER (enroll_status = 'PreReg') AS prereg_count,
    count(DISTINCT user_id) FILTER (enroll_status = 'Inactive') AS inactive_count,
    count(DISTINCT user_id) AS student_count
FROM $students_export
WHERE trim(user_id, $SPACE) <> ''
GROUP BY CUBE (school_code, grade)
