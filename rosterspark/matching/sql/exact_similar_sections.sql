-- All the pairs of which similar_sections finds nearly all.
WITH seats AS (
    SELECT *, count(*) OVER (PARTITION BY section_id) AS size FROM $scheduled_seats QUALIFY size >= 5
)
SELECT
    a.section_id AS section_a,
    b.section_id AS section_b,
    count(*) AS shared_students,
    count(*) / (min(a.size) + min(b.size) - count(*)) AS similarity
FROM seats AS a
JOIN seats AS b USING (student_id)
WHERE a.section_id < b.section_id
GROUP BY ALL
HAVING similarity >= 0.8
