WITH RECURSIVE linked AS (
    SELECT DISTINCT a.class_id AS here, b.class_id AS there
    FROM $blend_sections AS a
    JOIN $blend_sections AS b USING (section_id)
), reached (origin, here) AS (
    SELECT class_id, class_id FROM $blend_sessions
    UNION
    SELECT origin, there FROM reached JOIN linked USING (here) WHERE origin < there
)
SELECT DISTINCT
    class_id,
    cluster_id,
    count(DISTINCT class_id) OVER (PARTITION BY cluster_id) AS blend_count,
    count(DISTINCT section_id) OVER (PARTITION BY cluster_id) AS section_count
FROM (SELECT here AS class_id, min(origin) AS cluster_id FROM reached GROUP BY here)
JOIN $blend_sections USING (class_id)
