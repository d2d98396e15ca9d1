SELECT
    nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name,
    nullif(email_address, '') AS email,
    nullif(student_number, '') AS student_user_id
FROM emergency_contacts
