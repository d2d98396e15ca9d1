SELECT source_table, spelled AS raw_grade, grade_code AS grade, is_homeroom, count(*) AS row_count
FROM (
    SELECT 'student_demographic' AS source_table, grade AS spelled, grade_code, is_homeroom FROM $demographic_rows
    UNION ALL
    SELECT 'student_schedule', grade, grade_code, is_homeroom FROM $schedule_rows
)
GROUP BY ALL
