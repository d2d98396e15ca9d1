SELECT
    row_no,
    enroll_status AS with_status,
    if(trim(withdraw_date, $SPACE) <> '', 'Inactive', 'Active') AS with_withdraw_date,
    'Active' AS with_neither
FROM $demographic_rows
