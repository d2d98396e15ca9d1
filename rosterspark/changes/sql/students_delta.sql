WITH before AS (SELECT * EXCLUDE (update_id, changed_at) FROM $student_versions WHERE update_id IS NULL)
SELECT *, if(user_id IN (SELECT user_id FROM before), 'updated', 'added') AS change_kind
FROM (SELECT * EXCLUDE update_id FROM $students_upsert EXCEPT FROM before)
