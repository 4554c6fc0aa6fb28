-- Lot groups with break time, net working time and utilisation.
-- Builds on: lot_groups
pieces AS (
    SELECT ent_id, start_sec AS s, end_sec AS e FROM worktimes
    WHERE type_cd = 'BRK' AND start_sec IS NOT NULL AND end_sec IS NOT NULL AND end_sec > start_sec
    UNION ALL
    SELECT ent_id, start_sec, 86400 FROM worktimes
    WHERE type_cd = 'BRK' AND start_sec IS NOT NULL AND end_sec IS NOT NULL AND end_sec < start_sec
    UNION ALL
    SELECT ent_id, 0, end_sec FROM worktimes
    WHERE type_cd = 'BRK' AND start_sec IS NOT NULL AND end_sec IS NOT NULL AND end_sec < start_sec AND end_sec > 0
),
days AS (
    SELECT g.report_date, g.ent_id, g.mkey, g.lot, g.work_start, g.work_end,
           unnest(generate_series(CAST(g.work_start AS DATE), CAST(g.work_end AS DATE), INTERVAL 1 DAY)) AS day
    FROM g WHERE g.work_end > g.work_start
),
clipped AS (
    SELECT days.report_date, days.ent_id, days.mkey, days.lot,
           greatest(days.work_start, CAST(days.day AS TIMESTAMP) + to_seconds(p.s)) AS lo,
           least(days.work_end, CAST(days.day AS TIMESTAMP) + to_seconds(p.e)) AS hi
    FROM days JOIN pieces p ON p.ent_id = days.ent_id
),
ordered AS (
    SELECT *, max(hi) OVER (PARTITION BY report_date, ent_id, mkey, lot ORDER BY lo, hi
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM clipped WHERE hi > lo
),
covered AS (
    SELECT report_date, ent_id, mkey, lot,
           sum(epoch(hi) - epoch(CASE WHEN reach IS NULL OR reach < lo THEN lo ELSE least(reach, hi) END)) AS secs
    FROM (SELECT * FROM ordered WHERE reach IS NULL OR hi > reach)
    GROUP BY ALL
),
b AS (
    SELECT g.*, CASE WHEN g.work_end IS NULL OR g.work_start IS NULL THEN NULL
                     WHEN g.work_end <= g.work_start THEN 0
                     ELSE CAST(round(CAST(coalesce(cv.secs, 0) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS break_s
    FROM g LEFT JOIN covered cv ON cv.report_date = g.report_date AND cv.ent_id = g.ent_id AND cv.mkey = g.mkey
                    AND cv.lot IS NOT DISTINCT FROM g.lot
),
u AS (
    SELECT *, CAST(round(CAST(epoch(work_end) - epoch(work_start) AS DECIMAL(38, 6)), 0) AS BIGINT) - break_s AS net_work_s
    FROM b
),
full_summary AS (
    SELECT *, net_work_s - machining_s AS down_vs_work_s, load_s - machining_s AS down_vs_load_s,
           CASE WHEN net_work_s <> 0 THEN machining_s / net_work_s END AS util_vs_work,
           CASE WHEN load_s <> 0 THEN machining_s / load_s END AS util_vs_load
    FROM u
)
