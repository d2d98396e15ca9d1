SELECT *, concat(school_number, '_', coalesce(homeroom, 'UnassignedHomeroom'), '_', (FROM $run_year)) AS class_id
FROM $demographic_rows
WHERE is_homeroom
