-- The fields of every record of the five outputs.
SELECT 'Students' AS entity, list_value(*COLUMNS(*)) AS fields FROM $students_export
UNION ALL SELECT 'Staff', list_value(*COLUMNS(*)) FROM $staff_export
UNION ALL SELECT 'Family', list_value(*COLUMNS(*)) FROM $family_export
UNION ALL SELECT 'Classes', list_value(*COLUMNS(*)) FROM $classes_export
UNION ALL SELECT 'Enrollments', list_value(*COLUMNS(*)) FROM $enrollments_export
