-- The demographic edits as an extract whose row_no is the update_id.
SELECT DISTINCT update_id AS row_no, nullif(COLUMNS(* EXCLUDE (update_id, changed_at, sent_at)), '')
FROM demographic_updates
