WITH moments AS (
    SELECT *, [school_code, grade, homeroom, enroll_status] AS placement
    FROM $student_versions
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY update_id DESC) = 1
), moves AS (
    SELECT * FROM moments
    QUALIFY lag(placement) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST) IS DISTINCT FROM placement
)
SELECT
    student_number,
    (row_number() OVER in_time)::INT AS version_no,
    school_code,
    grade,
    homeroom,
    enroll_status,
    changed_at AS valid_from,
    lead(changed_at) OVER in_time AS valid_to
FROM moves
WINDOW in_time AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
