SELECT
    dropped.change_id AS drop_id,
    added.change_id AS add_id,
    student_id,
    dropped.section_id AS from_section,
    added.section_id AS to_section,
    (epoch_us(added.changed_at) - epoch_us(dropped.changed_at)) // 1000000 AS gap_seconds
FROM $counting_changes AS dropped
JOIN $counting_changes AS added USING (student_id)
WHERE dropped.change_type = 'DROP'
    AND added.change_type = 'ADD'
    AND dropped.section_id <> added.section_id
    AND epoch_us(added.changed_at) - epoch_us(dropped.changed_at) BETWEEN 0 AND 1800e6
