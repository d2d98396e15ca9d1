SELECT
    student_id,
    school_number,
    term,
    semester,
    day_code,
    period_code,
    list_sort(list(DISTINCT class_id)) AS class_ids
FROM $scheduled_seats
JOIN $meeting_rows USING (section_id)
JOIN $section_class_ids USING (section_id)
WHERE trim(day_code, $SPACE) <> '' AND trim(period_code, $SPACE) <> ''
GROUP BY ALL
HAVING count(DISTINCT class_id) >= 2
