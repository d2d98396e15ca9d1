SELECT * FROM $change_rows
WHERE change_type IN ('ADD', 'DROP') AND section_id IS NOT NULL AND trim(student_id, $SPACE) <> ''
