-- One row per tenant-day and lot changeover sample with its size, mean, deviation, quantiles and upper
-- fence.
-- Builds on: detail_rows
WITH
k AS (SELECT min(value_num) AS k FROM ref_codes WHERE grp_cd = 'proc_report_const' AND cd = '1'),
lots AS (
    SELECT ent_id, report_date, lot, count(*) AS n_values, avg(idle_s) AS idle_mean,
           quantile_cont(idle_s, 0.5) AS idle_median, round(stddev_samp(idle_s), 6) AS idle_std,
           quantile_cont(idle_s, 0.0) AS idle_min, quantile_cont(idle_s, 0.25) AS idle_q1,
           quantile_cont(idle_s, 0.5) AS idle_q2, quantile_cont(idle_s, 0.75) AS idle_q3,
           quantile_cont(idle_s, 1.0) AS idle_max
    FROM detail WHERE NOT is_first AND lot IS NOT NULL AND idle_s IS NOT NULL
    GROUP BY ent_id, report_date, lot
)
SELECT lots.*, idle_q3 - idle_q1 AS idle_iqr, idle_q3 + k.k * (idle_q3 - idle_q1) AS idle_fence
FROM lots CROSS JOIN k
