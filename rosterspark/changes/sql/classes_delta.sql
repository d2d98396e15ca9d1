SELECT
    coalesce(later.class_id, earlier.class_id) AS class_id,
    CASE WHEN earlier.class_id IS NULL THEN 'added' WHEN later.class_id IS NULL THEN 'removed' ELSE 'updated' END
        AS change_kind,
    later.class_name,
    later.grade,
    later.school_id,
    earlier.class_name AS old_class_name
FROM $classes_export AS earlier
FULL JOIN ${classes_export with merged_extract as schedule_extract} AS later ON earlier.class_id = later.class_id
WHERE earlier.class_name IS DISTINCT FROM later.class_name
    OR earlier.grade IS DISTINCT FROM later.grade
    OR earlier.school_id IS DISTINCT FROM later.school_id
