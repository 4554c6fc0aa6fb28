-- Milliseconds to whole seconds, halves away from zero.
WITH
c AS (SELECT DISTINCT * FROM cycles)
SELECT seq, CASE WHEN period_ms >= 0 THEN (period_ms + 500) // 1000 ELSE -((500 - (period_ms)) // 1000) END AS period_s, CASE WHEN active_ms >= 0 THEN (active_ms + 500) // 1000 ELSE -((500 - (active_ms)) // 1000) END AS active_s, CASE WHEN idle_ms >= 0 THEN (idle_ms + 500) // 1000 ELSE -((500 - (idle_ms)) // 1000) END AS idle_s FROM c
