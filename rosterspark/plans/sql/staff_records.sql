SELECT
    row_no,
    nullif(teacher_id, '') AS user_id,
    nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name,
    nullif(email_address, '') AS email,
    if(trim(teaching_staff, $SPACE) IN ('y', 'Y'), 'teacher', 'administrator') AS user_role,
    nullif(school_number, '') AS school_id
FROM staff_info
