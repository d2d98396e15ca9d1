SELECT school_id, class_name, count(*) AS class_count, list(class_id ORDER BY class_id) AS class_ids
FROM $classes_export
WHERE school_id IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
