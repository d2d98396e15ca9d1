WITH cells AS (
    SELECT 'student_schedule' AS source_table, column_name, cell
    FROM student_schedule UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'student_demographic', column_name, cell
    FROM student_demographic UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'staff_info', column_name, cell
    FROM staff_info UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'emergency_contacts', column_name, cell
    FROM emergency_contacts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'course_info', column_name, cell
    FROM course_info UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'class_info', column_name, cell
    FROM class_info UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'staff_roster', column_name, cell
    FROM staff_roster UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
), text_columns AS (
    SELECT table_name AS source_table, column_name
    FROM information_schema.columns
    WHERE column_name <> 'row_no' AND table_name IN (
        'student_schedule', 'student_demographic', 'staff_info', 'emergency_contacts',
        'course_info', 'class_info', 'staff_roster'
    )
)
SELECT
    source_table,
    column_name,
    count(cells.column_name) AS row_count,
    row_count - count(nullif(cell, '')) AS null_count,
    count(*) FILTER (cell <> '' AND trim(cell, $SPACE) = '') AS blank_count,
    count(*) FILTER (trim(cell, $SPACE) NOT IN ('', cell)) AS padded_count,
    count(DISTINCT nullif(cell, '')) AS distinct_count,
    coalesce(max(length(cell)), 0)::INT AS max_length
FROM text_columns
LEFT JOIN cells USING (source_table, column_name)
GROUP BY source_table, column_name
