-- Detail rows: each distinct cycle of a tenant (code matched exactly) on a registered machine, with
-- rounded durations, the first-cycle flag and the report row number.
-- Builds on: detail_rows
SELECT report_date, seq, ent_id, mkey, lot, ent_code, ent_name, machine_no, mid, program, plan_qty, part_no, start_ts, end_ts, period_s, active_s, idle_hms, wait_s, cycle_s, is_first, idle_s, row_no FROM detail
