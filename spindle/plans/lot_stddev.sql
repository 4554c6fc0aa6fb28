-- Per-lot changeover statistics of each detail row: idle_std.
-- Builds on: detail_statistics
SELECT ent_id, seq, idle_std FROM report
