SELECT
    class_id,
    coalesce(
        blends.class_name,
        if(length(full_name) > 100, regexp_replace(left(full_name, 97), ' [^ ]*\z', '') || '...', full_name)
    ) AS class_name
FROM (
    SELECT
        class_id,
        concat_ws(' ', if(trim(primary_teacher, $SPACE) IN ('y', 'Y'), teacher_part, NULL), course_part)
            AS full_name
    FROM $subject_openers
)
LEFT JOIN $blended_classes AS blends USING (class_id)
