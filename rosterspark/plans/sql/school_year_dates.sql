WITH stated AS (
    SELECT trim(left(arg_min(school_year, row_no), 4), $SPACE) AS digits
    FROM student_schedule
    WHERE school_year <> ''
), parsed AS (
    SELECT CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN digits::INT END AS stated_year FROM stated
)
SELECT
    coalesce(stated_year, 2027) AS school_year,
    if(stated_year IS NULL, 'clock', 'schedule') AS year_source,
    school_year || '-08-25' AS start_date,
    (school_year + 1) || '-07-25' AS end_date
FROM parsed
