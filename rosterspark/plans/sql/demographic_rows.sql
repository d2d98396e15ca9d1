-- The demographics with their trimmed teachers, grade codes and statuses.
SELECT
    students.*,
    nullif(trim(teacher_id, $SPACE), '') AS teacher,
    coalesce(code, 'UG') AS grade_code,
    coalesce(code, 'UG') IN (SELECT code FROM $homeroom_grades) AS is_homeroom,
    CASE trim(enrolment_status, $SPACE)
        WHEN 'Active' THEN 'Active' WHEN 'PreReg' THEN 'PreReg' ELSE 'Inactive'
    END AS enroll_status
FROM $demographic_extract AS students
LEFT JOIN $grade_spellings ON spelling = upper(trim(grade, $SPACE))
