-- Per-lot changeover statistics of each detail row: idle_mean.
-- Builds on: detail_statistics
SELECT ent_id, seq, idle_mean FROM report
