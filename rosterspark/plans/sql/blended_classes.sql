SELECT
    class_id,
    if(length(full_name) > 100, regexp_replace(left(full_name, 97), ' [^ ]*\z', '') || '...', full_name)
        AS class_name,
    grades,
    school_id,
    section_ids
FROM $blend_sessions
