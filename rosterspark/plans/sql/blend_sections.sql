SELECT session_key, class_id, school_id, unnest(section_ids) AS section_id FROM $blend_sessions
