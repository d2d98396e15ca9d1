WITH moves AS (
    SELECT DISTINCT
        student_number, trim(school_number, $SPACE) AS school, trim(previous_school_number, $SPACE) AS feeder
    FROM student_demographic
)
SELECT
    school AS school_number,
    (row_number() OVER (PARTITION BY school ORDER BY count(*) DESC, feeder))::INT AS feeder_rank,
    feeder AS previous_school_number,
    count(*) AS student_count,
    count(*) / sum(count(*)) OVER (PARTITION BY school) AS share
FROM moves
WHERE trim(student_number, $SPACE) <> '' AND school <> '' AND feeder NOT IN ('', school)
GROUP BY school, feeder
QUALIFY feeder_rank <= 3
