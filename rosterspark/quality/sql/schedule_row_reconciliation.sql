WITH fates AS (
    SELECT
        school_number,
        CASE
            WHEN is_homeroom THEN 'homeroom'
            WHEN section_id IS NULL THEN 'no_section'
            WHEN row_no IN (SELECT min(row_no) FROM $subject_rows GROUP BY class_id, student_id) THEN 'enrolled'
            ELSE 'repeated'
        END AS fate
    FROM $schedule_rows
)
SELECT
    school_number,
    count(*) AS source_rows,
    count(*) FILTER (fate = 'homeroom') AS homeroom_rows,
    count(*) FILTER (fate = 'no_section') AS no_section_rows,
    count(*) FILTER (fate = 'repeated') AS repeated_rows,
    count(*) FILTER (fate = 'enrolled') AS enrolled_rows
FROM fates
GROUP BY school_number
