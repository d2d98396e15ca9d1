WITH students AS (
    SELECT
        student_number,
        nullif(lower(trim(legal_first_name, $SPACE)), '') AS first_name,
        nullif(lower(trim(legal_surname, $SPACE)), '') AS last_name,
        CASE
            WHEN regexp_full_match(born, '\d{4}-\d\d-\d\d') THEN try_strptime(born, '%Y-%m-%d')
            WHEN regexp_full_match(born, '\d\d-[A-Za-z]{3}-\d{4}') THEN try_strptime(born, '%d-%b-%Y')
        END::DATE AS birth_date
    FROM (
        -- Unicode lowers a dotted capital I to two code points, and DuckDB to one.
        SELECT
            student_number,
            replace(COLUMNS('^legal_'), chr(304), 'i' || chr(775)),
            trim(date_of_birth, $SPACE) AS born
        FROM student_demographic
        WHERE trim(student_number, $SPACE) <> ''
        QUALIFY row_number() OVER (PARTITION BY student_number ORDER BY row_no) = 1
    )
), pairs AS (
    SELECT
        a.student_number AS student_number_a,
        b.student_number AS student_number_b,
        birth_date,
        string_split(if(a.first_name = b.first_name, a.last_name, a.first_name), '') AS letters_a,
        string_split(if(a.first_name = b.first_name, b.last_name, b.first_name), '') AS letters_b,
        list_distinct(letters_a || letters_b) AS alphabet
    FROM students AS a
    JOIN students AS b USING (birth_date)
    WHERE a.student_number < b.student_number AND (a.first_name = b.first_name OR a.last_name = b.last_name)
)
SELECT
    student_number_a,
    student_number_b,
    birth_date,
    -- DuckDB counts edits in bytes, so every letter is first replaced by a single byte.
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
    )::INT AS name_distance
FROM pairs
WHERE name_distance <= 2
