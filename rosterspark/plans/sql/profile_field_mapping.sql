SELECT
    'SIS' AS source_system,
    user_id,
    user_id || '_' || (FROM $run_year) AS account_id,
    user_role,
    if(contains(email, '@'), lower(trim(string_split(email, '@')[-1], $SPACE)), NULL) AS email_domain,
    '2026-09-08' AS start_date,
    (SELECT end_date FROM $school_year_dates) AS end_date,
    NULL::VARCHAR AS nickname,
    NULL::VARCHAR AS badge
FROM $staff_records
