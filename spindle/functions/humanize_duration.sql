-- Changeover seconds as Korean hours, minutes and seconds without zero parts.
WITH
c AS (SELECT DISTINCT * FROM cycles),
s AS (SELECT seq, CASE WHEN period_ms >= 0 THEN (period_ms + 500) // 1000 ELSE -((500 - (period_ms)) // 1000) END AS p, CASE WHEN active_ms >= 0 THEN (active_ms + 500) // 1000 ELSE -((500 - (active_ms)) // 1000) END AS a, CASE WHEN idle_ms >= 0 THEN (idle_ms + 500) // 1000 ELSE -((500 - (idle_ms)) // 1000) END AS i,
             (abs(period_ms - active_ms) + 500) // 1000 AS w, CASE WHEN period_ms + idle_ms >= 0 THEN (period_ms + idle_ms + 500) // 1000 ELSE -((500 - (period_ms + idle_ms)) // 1000) END AS y FROM c)
SELECT seq, i AS idle_s,
       CASE WHEN i IS NULL OR i < 0 THEN NULL
            ELSE concat_ws(' ', CASE WHEN i // 3600 > 0 THEN (i // 3600) || '시간' END,
                                CASE WHEN (i % 3600) // 60 > 0 THEN ((i % 3600) // 60) || '분' END,
                                CASE WHEN i % 60 > 0 THEN (i % 60) || '초' END) END AS idle_text
FROM s
