SELECT staff.*, nullif(staff_sourceid, '') AS staff_sourceid
FROM $staff_records AS staff
LEFT JOIN (
    SELECT teacher_id, first(staff_sourceid ORDER BY row_no) AS staff_sourceid FROM staff_roster GROUP BY 1
) ON teacher_id = user_id
