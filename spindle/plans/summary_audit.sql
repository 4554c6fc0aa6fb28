-- The stored summary against the log, lot by lot.
-- Builds on: lot_groups
SELECT report_date, ent_id, mkey, lot,
       CASE WHEN g.part_count IS NULL THEN 'only_stored' WHEN r.ent_id IS NULL THEN 'only_log' ELSE 'both' END AS status,
       r.part_count - g.part_count AS part_diff, r.load_s - g.load_s AS load_diff_s,
       r.machining_s - g.machining_s AS machining_diff_s
FROM lot_reports r FULL JOIN g USING (report_date, ent_id, mkey, lot)
