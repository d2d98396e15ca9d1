SELECT
    school_number,
    change_date,
    count(*) FILTER (change_type = 'ADD') AS add_count,
    count(*) FILTER (change_type = 'DROP') AS drop_count,
    count(*) - add_count - drop_count AS other_count,
    count(*) FILTER (epoch_us(sent_at) - epoch_us(changed_at) > 3600e6) AS late_count
FROM $change_rows
GROUP BY school_number, change_date
