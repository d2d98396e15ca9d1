-- The contacts that have an address.
SELECT
    *,
    lower(trim(email_address, $SPACE)) AS email,
    if(trim(student_number, $SPACE) <> '', student_number, NULL) AS student
FROM emergency_contacts
WHERE contains(email_address, '@')
