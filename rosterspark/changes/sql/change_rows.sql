-- Every schedule change once, with its trimmed section and its UTC date.
SELECT DISTINCT
    change_id,
    changed_at,
    sent_at,
    nullif(COLUMNS(* EXCLUDE (change_id, changed_at, sent_at)), ''),
    nullif(trim(master_timetable_id, $SPACE), '') AS section_id,
    make_timestamp(epoch_us(changed_at))::DATE AS change_date
FROM schedule_changes
