-- Totals, break time and utilisation per machine and tenant-day, all lots together.
-- Builds on: machine_days
SELECT report_date, ent_id, mkey, ent_name, machine_no, part_count, lot_count, work_start, work_end, break_s,
       net_work_s, load_s, machining_s, changeover_s, util_vs_work, util_vs_load
FROM machine_days
