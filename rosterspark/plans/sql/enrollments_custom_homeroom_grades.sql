SELECT * FROM ${enrollments_export with early_homeroom_grades as homeroom_grades}
