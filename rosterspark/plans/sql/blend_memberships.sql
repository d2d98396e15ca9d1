SELECT listed.class_id AS blend_id, section_id, placed.class_id, placed.class_id = listed.class_id AS is_kept
FROM $blend_sections AS listed
JOIN $section_class_ids AS placed USING (section_id)
