-- The fields of every record of the five outputs under the custom profile.
SELECT 'Students' AS entity, list_value(*COLUMNS(*)) AS fields
FROM (
    SELECT * REPLACE (
        preferred_first_name AS first_name, preferred_last_name AS last_name,
        first_name AS preferred_first_name, last_name AS preferred_last_name,
        student_number || '@learn.example.org' AS email_address
    )
    FROM $students_export
)
UNION ALL SELECT 'Staff', list_value(*COLUMNS(*)) FROM $staff_export
UNION ALL SELECT 'Family', list_value(*COLUMNS(*)) FROM $family_export
UNION ALL SELECT 'Classes', [class_id, class_name, grade, school_id, '2025-08-25', '2026-07-25'] FROM $classes_export
UNION ALL SELECT 'Enrollments', list_value(*COLUMNS(*)) FROM $enrollments_export
