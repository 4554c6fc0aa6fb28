-- Absolute gap between machining and net machining time in seconds.
WITH
c AS (SELECT DISTINCT * FROM cycles)
SELECT seq, (abs(period_ms - active_ms) + 500) // 1000 AS wait_s FROM c
