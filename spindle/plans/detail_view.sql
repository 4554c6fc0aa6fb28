-- The reader's columns of the detail sheet.
-- Builds on: detail_rows
SELECT report_date, ent_name, machine_no, mid, program, plan_qty, part_no, start_ts, end_ts, period_s, active_s, idle_hms, wait_s, cycle_s, row_no FROM detail
