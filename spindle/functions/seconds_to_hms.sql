-- Durations as [-]HH:MM:SS with unbounded hours.
WITH
c AS (SELECT DISTINCT * FROM cycles),
s AS (SELECT seq, CASE WHEN period_ms >= 0 THEN (period_ms + 500) // 1000 ELSE -((500 - (period_ms)) // 1000) END AS p, CASE WHEN active_ms >= 0 THEN (active_ms + 500) // 1000 ELSE -((500 - (active_ms)) // 1000) END AS a, CASE WHEN idle_ms >= 0 THEN (idle_ms + 500) // 1000 ELSE -((500 - (idle_ms)) // 1000) END AS i,
             (abs(period_ms - active_ms) + 500) // 1000 AS w, CASE WHEN period_ms + idle_ms >= 0 THEN (period_ms + idle_ms + 500) // 1000 ELSE -((500 - (period_ms + idle_ms)) // 1000) END AS y FROM c)
SELECT seq, CASE WHEN p IS NULL THEN NULL ELSE printf('%s%02d:%02d:%02d', CASE WHEN p < 0 THEN '-' ELSE '' END, abs(p) // 3600, (abs(p) % 3600) // 60, abs(p) % 60) END AS period_hms, CASE WHEN a IS NULL THEN NULL ELSE printf('%s%02d:%02d:%02d', CASE WHEN a < 0 THEN '-' ELSE '' END, abs(a) // 3600, (abs(a) % 3600) // 60, abs(a) % 60) END AS active_hms, CASE WHEN i IS NULL THEN NULL ELSE printf('%s%02d:%02d:%02d', CASE WHEN i < 0 THEN '-' ELSE '' END, abs(i) // 3600, (abs(i) % 3600) // 60, abs(i) % 60) END AS idle_hms, CASE WHEN w IS NULL THEN NULL ELSE printf('%s%02d:%02d:%02d', CASE WHEN w < 0 THEN '-' ELSE '' END, abs(w) // 3600, (abs(w) % 3600) // 60, abs(w) % 60) END AS wait_hms, CASE WHEN y IS NULL THEN NULL ELSE printf('%s%02d:%02d:%02d', CASE WHEN y < 0 THEN '-' ELSE '' END, abs(y) // 3600, (abs(y) % 3600) // 60, abs(y) % 60) END AS cycle_hms FROM s
