SELECT
    session_key,
    count(*) AS row_count,
    count(DISTINCT [school_number, teacher, term, semester, day_code, period_code]) AS spelling_count,
    count(DISTINCT section_id) AS section_count,
    coalesce(string_agg(DISTINCT grade, '/' ORDER BY grade), '') AS grades,
    count(DISTINCT grade) >= 2 AS is_blend
FROM $meeting_rows
LEFT JOIN $section_grades USING (section_id)
GROUP BY session_key
