-- Machining plus changeover, rounded once.
WITH
c AS (SELECT DISTINCT * FROM cycles)
SELECT seq, CASE WHEN period_ms + idle_ms >= 0 THEN (period_ms + idle_ms + 500) // 1000 ELSE -((500 - (period_ms + idle_ms)) // 1000) END AS cycle_s FROM c
