-- Net working time, downtimes and utilisation per lot group.
-- Builds on: lot_utilisation
SELECT report_date, ent_id, mkey, lot, net_work_s, down_vs_work_s, down_vs_load_s, util_vs_work, util_vs_load FROM full_summary
