WITH RECURSIVE listed AS (
    SELECT DISTINCT student, [email, lower(trim(first_name, $SPACE)), lower(trim(last_name, $SPACE))] AS adult
    FROM $contact_rows
    WHERE student IS NOT NULL AND adult[2] <> '' AND adult[3] <> ''
), linked AS (
    SELECT DISTINCT a.student AS here, b.student AS there FROM listed AS a JOIN listed AS b USING (adult)
), reached (origin, here) AS (
    SELECT student_number, student_number FROM emergency_contacts WHERE trim(student_number, $SPACE) <> ''
    UNION
    SELECT origin, there FROM reached JOIN linked USING (here) WHERE origin < there
)
SELECT here AS student_number, min(origin) AS household_id, count(*) OVER (PARTITION BY min(origin)) AS household_size
FROM reached
GROUP BY here
