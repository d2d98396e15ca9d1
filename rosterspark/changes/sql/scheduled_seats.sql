SELECT DISTINCT student_id, section_id
FROM $schedule_rows
WHERE section_id IS NOT NULL AND trim(student_id, $SPACE) <> ''
