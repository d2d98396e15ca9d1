SELECT class_id, teacher AS user_id, 'teacher' AS user_role, first(school_number ORDER BY row_no) AS school_id
FROM $subject_rows
WHERE blend_count = 0 AND teacher IS NOT NULL
GROUP BY class_id, teacher
