-- The fields of every record, in the order in which the single files hold them.
WITH class_places AS (
    SELECT class_id, 0 AS part, row_no FROM $homeroom_openers
    UNION ALL SELECT class_id, 1, row_no FROM $subject_openers
), enrollment_places AS (
    SELECT class_id, student_number AS user_id, 'student' AS user_role, 0 AS part, '' AS session, row_no
    FROM $homeroom_rows
    UNION ALL SELECT class_id, teacher, 'teacher', 1, '', row_no FROM $homeroom_openers
    UNION ALL SELECT class_id, student_id, 'student', 2, '', row_no FROM $subject_rows
    UNION ALL SELECT class_id, teacher, 'teacher', 3, blend.session_key, row_no
    FROM $blend_sections blend JOIN $meeting_rows USING (section_id)
    WHERE EXISTS (FROM $schedule_rows WHERE NOT is_homeroom)
    UNION ALL SELECT class_id, teacher, 'teacher', 4, '', row_no FROM $subject_rows WHERE blend_count = 0
), placed AS (
    SELECT 'Students' AS entity, list_value(*COLUMNS(* EXCLUDE row_no)) AS fields, (0, '', row_no) AS place
    FROM $student_records
    UNION ALL SELECT 'Staff', list_value(*COLUMNS(* EXCLUDE row_no)), (0, '', row_no) FROM $staff_records
    UNION ALL SELECT 'Family', [first_name, last_name, email_address, student_number], (0, '', row_no)
    FROM emergency_contacts
    UNION ALL SELECT 'Classes', [class_id, class_name, grade, school_id, start_date, end_date], min((part, '', row_no))
    FROM $classes_export JOIN class_places USING (class_id)
    GROUP BY ALL
    UNION ALL SELECT 'Enrollments', [e.class_id, e.user_id, e.user_role, school_id], min((part, session, row_no))
    FROM $enrollments_export e JOIN enrollment_places p
        ON e.class_id = p.class_id AND e.user_role = p.user_role AND e.user_id IS NOT DISTINCT FROM p.user_id
    GROUP BY ALL
)
SELECT entity, fields FROM placed ORDER BY entity, place
