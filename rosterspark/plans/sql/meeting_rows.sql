-- The class meetings with their trimmed keys and sessions.
SELECT
    *,
    nullif(trim(master_timetable_id, $SPACE), '') AS section_id,
    nullif(trim(teacher_id, $SPACE), '') AS teacher,
    concat(school_number, '_', teacher, '_', term, '_', semester, '_', day_code, '_', period_code) AS session_key
FROM (SELECT row_no, nullif(COLUMNS(* EXCLUDE row_no), '') FROM class_info)
