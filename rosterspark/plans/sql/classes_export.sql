SELECT
    *,
    (SELECT start_date FROM $school_year_dates) AS start_date,
    (SELECT end_date FROM $school_year_dates) AS end_date
FROM (
    FROM $homeroom_classes
    UNION ALL
    FROM $subject_classes ANTI JOIN $homeroom_classes USING (class_id)
)
WHERE EXISTS (FROM $schedule_extract)
