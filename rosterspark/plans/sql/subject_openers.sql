-- The first row of each subject class, with the two halves of its name.
WITH openers AS (
    SELECT * FROM $subject_rows QUALIFY row_number() OVER (PARTITION BY class_id ORDER BY row_no) = 1
), teachers AS (
    SELECT trim(teacher_id, $SPACE) AS teacher, first(last_name ORDER BY row_no) AS last_name
    FROM staff_info
    GROUP BY 1
), catalogue AS (
    SELECT school_number, course_code AS district_course_code, first(title ORDER BY row_no) AS title
    FROM course_info
    GROUP BY 1, 2
)
SELECT
    openers.*,
    nullif(trim(last_name, $SPACE), '') AS teacher_part,
    concat_ws(
        ' ',
        coalesce(nullif(trim(title, $SPACE), ''), 'Unknown Course'),
        '(' || nullif(trim(section_letter, $SPACE), '') || ')',
        (FROM $run_year)
    ) AS course_part
FROM openers
LEFT JOIN teachers USING (teacher)
LEFT JOIN catalogue USING (school_number, district_course_code)
