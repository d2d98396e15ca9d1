SELECT
    class_id,
    opener.teacher AS kept_teacher_id,
    list_sort(list_distinct(list(nullif(other.teacher, opener.teacher)))) AS lost_teacher_ids,
    opener.grade_code AS kept_grade,
    list_sort(list_distinct(list(nullif(other.grade_code, opener.grade_code)))) AS lost_grades
FROM $homeroom_openers AS opener
JOIN $homeroom_rows AS other USING (class_id)
GROUP BY class_id, opener.teacher, opener.grade_code
HAVING len(lost_teacher_ids) + len(lost_grades) > 0
