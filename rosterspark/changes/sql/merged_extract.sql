-- The merged schedule in its order, in the school year of the original.
SELECT
    row_number() OVER (ORDER BY origin = 'change', origin_id) AS row_no,
    (FROM $run_year) AS school_year,
    * EXCLUDE (origin, origin_id)
FROM $schedule_merge
