SELECT
    section_id,
    arg_max(spelled, first_row) AS raw_grade,
    arg_max(grade_code, first_row) AS grade,
    count(DISTINCT grade_code) AS grade_count
FROM (
    SELECT section_id, grade AS spelled, grade_code, min(row_no) AS first_row
    FROM $schedule_rows
    WHERE section_id IS NOT NULL AND grade IS NOT NULL
    GROUP BY ALL
)
GROUP BY section_id
