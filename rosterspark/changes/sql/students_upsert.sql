SELECT * EXCLUDE changed_at
FROM $student_versions
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
