-- Per-lot changeover statistics of each detail row: idle_iqr, idle_fence.
-- Builds on: detail_statistics
SELECT ent_id, seq, idle_iqr, idle_fence FROM report
