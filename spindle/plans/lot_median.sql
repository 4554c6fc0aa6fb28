-- Per-lot changeover statistics of each detail row: idle_median.
-- Builds on: detail_statistics
SELECT ent_id, seq, idle_median FROM report
