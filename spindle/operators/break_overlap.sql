-- Break seconds inside each lot group's work span, breaks repeated daily and merged where they
-- overlap.
-- Builds on: lot_utilisation
SELECT report_date, ent_id, mkey, lot, work_start, work_end, break_s FROM b
