-- Each student's first extract row and all their edits, as Students rows.
SELECT * EXCLUDE row_no
FROM (
    SELECT *, NULL AS update_id, NULL AS changed_at
    FROM $student_records
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY row_no) = 1
    UNION ALL
    SELECT *
    FROM ${student_records with edits_extract as demographic_extract}
    JOIN (SELECT DISTINCT update_id, changed_at FROM demographic_updates) ON update_id = row_no
)
WHERE trim(user_id, $SPACE) <> ''
