-- Per-lot changeover statistics of each detail row: idle_min, idle_q1, idle_q2, idle_q3, idle_max.
-- Builds on: detail_statistics
SELECT ent_id, seq, idle_min, idle_q1, idle_q2, idle_q3, idle_max FROM report
