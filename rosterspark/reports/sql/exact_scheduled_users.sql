-- What approx_scheduled_users estimates.
SELECT
    if(grouping(school_number) = 1, 'all', 'school') AS total_level,
    school_number,
    count(DISTINCT student_id) FILTER (trim(student_id, $SPACE) <> '') AS students,
    count(DISTINCT teacher) AS teachers,
    count(DISTINCT section_id) AS sections
FROM $schedule_rows
GROUP BY ROLLUP (school_number)
