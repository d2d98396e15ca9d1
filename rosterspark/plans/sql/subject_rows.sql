SELECT * FROM $schedule_rows JOIN $section_class_ids USING (section_id) WHERE NOT is_homeroom
