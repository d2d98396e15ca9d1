-- Counts each day's held seats afresh, from every seat's latest event so far.
WITH events AS (
    SELECT student_id, section_id, change_date, epoch_us(changed_at) AS entered, change_id, change_type
    FROM $counting_changes
    UNION ALL
    SELECT student_id, section_id, '-infinity'::DATE, NULL, NULL, 'ADD' FROM $scheduled_seats
), states AS (
    SELECT
        section_id,
        days.change_date,
        last(change_type ORDER BY entered NULLS FIRST, change_id) AS at_end,
        last(change_type ORDER BY entered NULLS FIRST, change_id) FILTER (events.change_date < days.change_date)
            AS at_start
    FROM (SELECT DISTINCT section_id, change_date FROM $counting_changes) AS days
    JOIN events USING (section_id)
    WHERE events.change_date <= days.change_date
    GROUP BY section_id, days.change_date, student_id
)
SELECT
    section_id,
    change_date,
    count(*) FILTER (at_end = 'ADD') AS headcount,
    headcount - count(*) FILTER (at_start = 'ADD') AS net_change
FROM states
GROUP BY section_id, change_date
