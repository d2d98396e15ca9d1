-- The demographics with each edited student's latest edit in place of their rows, and new students at the end.
WITH latest AS (
    SELECT update_id, nullif(COLUMNS(* EXCLUDE (update_id, changed_at, sent_at)), '')
    FROM demographic_updates
    WHERE trim(student_number, $SPACE) <> ''
    QUALIFY row_number() OVER (PARTITION BY student_number ORDER BY changed_at DESC, update_id DESC) = 1
), extracted AS (
    SELECT row_no, nullif(COLUMNS(* EXCLUDE row_no), '') FROM student_demographic
)
SELECT row_number() OVER (ORDER BY row_no NULLS LAST, update_id) AS row_no, * EXCLUDE (row_no, update_id)
FROM (
    FROM extracted ANTI JOIN latest USING (student_number)
    UNION ALL BY NAME
    FROM latest
    LEFT JOIN (SELECT student_number, min(row_no) AS row_no FROM extracted GROUP BY ALL) USING (student_number)
)
