WITH keyed AS (
    SELECT 'student_demographic' AS source_table, student_number AS key_value, NULL AS school, row_no,
        list_value(*COLUMNS(* EXCLUDE row_no)) AS fields
    FROM student_demographic
    UNION ALL
    SELECT 'staff_info', trim(teacher_id, $SPACE), NULL, row_no, list_value(*COLUMNS(* EXCLUDE row_no))
    FROM staff_info
    UNION ALL
    SELECT 'staff_roster', teacher_id, NULL, row_no, list_value(*COLUMNS(* EXCLUDE row_no))
    FROM staff_roster
    UNION ALL
    SELECT 'course_info', course_code, school_number, row_no, list_value(*COLUMNS(* EXCLUDE row_no))
    FROM course_info
    WHERE trim(school_number, $SPACE) <> ''
)
SELECT
    source_table,
    key_value,
    school AS school_number,
    count(*) AS row_count,
    count(DISTINCT [coalesce(field, '') FOR field IN fields]) AS version_count,
    min(row_no) AS first_row_no
FROM keyed
WHERE trim(key_value, $SPACE) <> ''
GROUP BY source_table, key_value, school
HAVING count(*) >= 2
