SELECT
    student_number,
    school_number,
    grade_code AS grade,
    CASE
        WHEN NOT EXISTS (FROM $schedule_rows WHERE student_id = student_number) THEN 'no_schedule'
        WHEN NOT EXISTS (FROM $schedule_rows AS taken WHERE student_id = student_number AND NOT taken.is_homeroom)
            THEN 'homeroom_grade_in_schedule'
        ELSE 'no_section'
    END AS reason
FROM (
    FROM $demographic_rows
    WHERE enroll_status <> 'Inactive' AND trim(student_number, $SPACE) <> ''
    QUALIFY row_number() OVER (PARTITION BY student_number ORDER BY row_no) = 1
)
ANTI JOIN (
    SELECT student_number FROM $demographic_rows WHERE is_homeroom
    UNION
    SELECT student_id FROM $schedule_rows WHERE NOT is_homeroom AND section_id IS NOT NULL
) USING (student_number)
