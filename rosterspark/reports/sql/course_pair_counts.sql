WITH choices AS (
    SELECT *, count(*) OVER (PARTITION BY school_number, course) AS course_size
    FROM (
        SELECT DISTINCT school_number, student_id, district_course_code AS course
        FROM $schedule_rows
        WHERE NOT is_homeroom
            AND trim(school_number, $SPACE) <> ''
            AND trim(student_id, $SPACE) <> ''
            AND trim(district_course_code, $SPACE) <> ''
    )
)
SELECT
    school_number,
    a.course AS course_a,
    b.course AS course_b,
    count(*) AS student_count,
    count(*) / min(least(a.course_size, b.course_size)) AS overlap
FROM choices AS a
JOIN choices AS b USING (school_number, student_id)
WHERE a.course < b.course
GROUP BY ALL
