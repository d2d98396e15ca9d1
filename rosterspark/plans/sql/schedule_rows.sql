-- The schedule with its trimmed keys and grade codes.
SELECT
    schedule.*,
    nullif(trim(master_timetable_id, $SPACE), '') AS section_id,
    nullif(trim(teacher_id, $SPACE), '') AS teacher,
    coalesce(code, 'UG') AS grade_code,
    coalesce(code, 'UG') IN (SELECT code FROM $homeroom_grades) AS is_homeroom
FROM $schedule_extract AS schedule
LEFT JOIN $grade_spellings ON spelling = upper(trim(grade, $SPACE))
