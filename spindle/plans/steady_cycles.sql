-- Detail rows that are not a machine's first cycle of the day.
-- Builds on: detail_rows
SELECT ent_id, seq, report_date, mkey, lot, idle_s FROM detail WHERE NOT is_first
