-- The first row of each homeroom.
SELECT * FROM $homeroom_rows QUALIFY row_number() OVER (PARTITION BY class_id ORDER BY row_no) = 1
