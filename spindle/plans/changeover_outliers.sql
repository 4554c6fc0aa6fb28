-- Detail rows whose changeover is above a positive upper fence.
-- Builds on: detail_statistics
SELECT ent_id, report_date, seq, mkey, lot, idle_s, idle_q3, idle_fence FROM report WHERE is_outlier
