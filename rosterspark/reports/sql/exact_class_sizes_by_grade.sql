-- The sorted sizes whose quantiles approx_class_size_quantiles estimates.
SELECT grade, list(student_count ORDER BY student_count) AS sizes
FROM $classes_export
JOIN $class_sizes USING (class_id)
GROUP BY grade
