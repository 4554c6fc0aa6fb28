-- Utilisation, median changeover and outliers per machine and week, with the change since the week before.
-- Builds on: machine_days, detail_statistics
WITH
weeks AS (
    SELECT CAST(date_trunc('week', report_date) AS DATE) AS week_start, ent_id, mkey, count(*) AS active_days,
           sum(part_count) AS part_count, sum(machining_s) FILTER (net_work_s IS NOT NULL) AS machining_s,
           sum(net_work_s) FILTER (machining_s IS NOT NULL) AS net_work_s
    FROM machine_days GROUP BY ALL
),
idle AS (
    SELECT CAST(date_trunc('week', report_date) AS DATE) AS week_start, ent_id, mkey,
           median(idle_s) FILTER (NOT is_first) AS median_idle_s, count(*) FILTER (is_outlier) AS outlier_count
    FROM report GROUP BY ALL
),
used AS (SELECT *, machining_s / nullif(net_work_s, 0) AS util_vs_work FROM weeks)
SELECT w.week_start, w.ent_id, w.mkey, w.active_days, w.part_count, w.machining_s, w.net_work_s, w.util_vs_work,
       i.median_idle_s, i.outlier_count, w.util_vs_work - p.util_vs_work AS util_change
FROM used w
JOIN idle i USING (week_start, ent_id, mkey)
LEFT JOIN used p ON p.ent_id = w.ent_id AND p.mkey = w.mkey AND p.week_start = w.week_start - 7
