SELECT * EXCLUDE row_no FROM $student_records
