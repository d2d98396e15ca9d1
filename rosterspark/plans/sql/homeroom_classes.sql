SELECT
    class_id,
    concat(
        if(trim(homeroom, $SPACE) <> '', homeroom, 'Unassigned Homeroom'),
        if(trim(teacher_name, $SPACE) <> '', ' - ' || teacher_name, ''),
        ' (', (FROM $run_year), ')'
    ) AS class_name,
    grade_code AS grade,
    school_number AS school_id
FROM $homeroom_openers
