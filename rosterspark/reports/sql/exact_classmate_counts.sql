-- What approx_classmate_counts estimates.
WITH seats AS (
    SELECT class_id, user_id FROM $enrollments_export WHERE user_role = 'student' AND trim(user_id, $SPACE) <> ''
)
SELECT own.user_id, count(DISTINCT class_id) AS class_count, count(DISTINCT other.user_id) - 1 AS classmates
FROM seats AS own
JOIN seats AS other USING (class_id)
GROUP BY own.user_id
