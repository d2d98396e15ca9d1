SELECT
    row_no,
    student_number AS user_id,
    student_number,
    legal_first_name AS first_name,
    legal_surname AS last_name,
    date_of_birth,
    grade_code AS grade,
    enroll_status,
    school_number AS school_code,
    homeroom,
    previous_school_number AS prereg_school_code,
    usual_first_name AS preferred_first_name,
    usual_surname AS preferred_last_name,
    '' AS community_hours,
    '' AS literacy_test_completed,
    student_email_address AS email_address
FROM $demographic_rows
