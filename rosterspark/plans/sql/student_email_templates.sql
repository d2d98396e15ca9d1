SELECT
    row_no,
    student_number || '@learn.example.org' AS number_email,
    usual_first_name || '.' || legal_surname || '@example.org' AS name_email,
    left(legal_first_name, 1) || repeat('0', 10 - length(student_number)) || student_number || '@example.org'
        AS padded_email,
    '' AS unknown_email
FROM $demographic_extract
