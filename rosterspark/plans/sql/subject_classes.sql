SELECT
    class_id,
    coalesce(
        blends.class_name,
        if(length(full_name) > 100, regexp_replace(left(full_name, 97), ' [^ ]*\z', '') || '...', full_name)
    ) AS class_name,
    if(blends.class_name IS NULL, grade_code, '') AS grade,
    school_number AS school_id
FROM (SELECT *, concat_ws(' ', teacher_part, course_part) AS full_name FROM $subject_openers)
LEFT JOIN $blended_classes AS blends USING (class_id)
