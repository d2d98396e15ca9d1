SELECT row_no, nullif(COLUMNS(* EXCLUDE row_no), '') FROM student_demographic
