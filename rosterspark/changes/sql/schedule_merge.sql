SELECT
    'extract' AS origin, row_no AS origin_id,
    school_number, student_id, grade, master_timetable_id, district_course_code, section_letter, teacher_id
FROM $schedule_rows
ANTI JOIN $counting_changes USING (student_id, section_id)
UNION ALL
SELECT
    'change', change_id,
    school_number, student_id, grade, master_timetable_id, district_course_code, section_letter, teacher_id
FROM $counting_changes
QUALIFY row_number() OVER (PARTITION BY student_id, section_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type = 'ADD'
