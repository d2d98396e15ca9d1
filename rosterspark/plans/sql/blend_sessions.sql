-- One row per blend, with its name at full length.
SELECT
    session_key,
    'BLENDED_' || session_key || '_' || (FROM $run_year) AS class_id,
    trim(concat_ws(
        ' ',
        nullif(trim(first(teacher_name ORDER BY row_no), $SPACE), ''),
        array_to_string(list_sort(list(DISTINCT coalesce(title, 'Unknown Course'))), ' / '),
        '(' || grades || ')',
        (FROM $run_year)
    ), $SPACE) AS full_name,
    grades,
    first(school_number ORDER BY row_no) AS school_id,
    list_sort(list_distinct(list(section_id))) AS section_ids
FROM $timetable_sessions
JOIN $meeting_rows USING (session_key)
LEFT JOIN $course_titles USING (course_code)
WHERE is_blend AND EXISTS (FROM course_info)
GROUP BY session_key, grades
