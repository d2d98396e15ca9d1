SELECT * EXCLUDE row_no FROM $staff_records
