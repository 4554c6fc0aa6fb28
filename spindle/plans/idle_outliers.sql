-- Per-lot changeover statistics of each detail row: idle_s, idle_fence, is_outlier.
-- Builds on: detail_statistics
SELECT ent_id, seq, idle_s, idle_fence, is_outlier FROM report
