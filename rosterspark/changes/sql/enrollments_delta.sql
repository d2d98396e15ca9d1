SELECT
    coalesce(later.class_id, earlier.class_id) AS class_id,
    coalesce(later.user_id, earlier.user_id) AS user_id,
    coalesce(later.user_role, earlier.user_role) AS user_role,
    if(later.class_id IS NULL, earlier.school_id, later.school_id) AS school_id,
    CASE WHEN earlier.class_id IS NULL THEN 'added' WHEN later.class_id IS NULL THEN 'removed' ELSE 'updated' END
        AS change_kind
FROM $enrollments_export AS earlier
FULL JOIN ${enrollments_export with merged_extract as schedule_extract} AS later
    ON earlier.class_id = later.class_id
    AND earlier.user_id IS NOT DISTINCT FROM later.user_id
    AND earlier.user_role = later.user_role
WHERE earlier.class_id IS NULL OR later.class_id IS NULL OR earlier.school_id IS DISTINCT FROM later.school_id
