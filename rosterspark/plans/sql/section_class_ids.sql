SELECT
    section_id,
    coalesce(arg_max(class_id, session_key), section_id || '_' || (FROM $run_year)) AS class_id,
    count(session_key) AS blend_count
FROM (SELECT section_id FROM $schedule_rows UNION SELECT section_id FROM $meeting_rows)
LEFT JOIN $blend_sections USING (section_id)
WHERE section_id IS NOT NULL
GROUP BY section_id
