-- Detail report: detail rows with per-lot changeover statistics over non-first cycles with a lot, the
-- upper fence with k from the code table, outlier marks, lot runs and stripes.
-- Builds on: detail_statistics
SELECT report_date, seq, ent_id, mkey, lot, ent_code, ent_name, machine_no, mid, program, plan_qty, part_no, start_ts, end_ts, period_s, active_s, idle_hms, wait_s, cycle_s, is_first, idle_s, idle_mean, idle_median, idle_std, idle_min, idle_q1, idle_q2, idle_q3, idle_max, idle_iqr, idle_fence, is_outlier, row_no, lot_run, CAST(lot_run % 2 AS INTEGER) AS lot_band, row_no % 2 = 1 AS is_striped FROM report
