SELECT DISTINCT class_id, teacher AS user_id, 'teacher' AS user_role, school_id
FROM $blend_sections
JOIN $meeting_rows USING (section_id)
WHERE teacher IS NOT NULL AND EXISTS (FROM $schedule_rows WHERE NOT is_homeroom)
