-- Detail rows with the changeover statistics of their lot, outlier marks and lot runs.
-- Builds on: detail_rows
sample AS (
    SELECT ent_id, report_date, lot,
           avg(idle_s) AS idle_mean, stddev_samp(idle_s) AS idle_std,
           quantile_cont(idle_s, 0.0) AS idle_min, quantile_cont(idle_s, 0.25) AS idle_q1,
           quantile_cont(idle_s, 0.5) AS idle_q2, quantile_cont(idle_s, 0.75) AS idle_q3,
           quantile_cont(idle_s, 1.0) AS idle_max
    FROM detail
    WHERE NOT is_first AND lot IS NOT NULL AND idle_s IS NOT NULL
    GROUP BY ent_id, report_date, lot
),
k AS (
    SELECT min(value_num) AS k FROM ref_codes WHERE grp_cd = 'proc_report_const' AND cd = '1'
),
joined AS (
    SELECT dt.*,
           CASE WHEN NOT dt.is_first AND dt.lot IS NOT NULL THEN s.idle_mean END AS idle_mean,
           CASE WHEN NOT dt.is_first AND dt.lot IS NOT NULL THEN s.idle_q2 END AS idle_median,
           CASE WHEN NOT dt.is_first AND dt.lot IS NOT NULL THEN round(s.idle_std, 6) END AS idle_std,
           CASE WHEN NOT dt.is_first AND dt.lot IS NOT NULL THEN s.idle_min END AS idle_min,
           CASE WHEN NOT dt.is_first AND dt.lot IS NOT NULL THEN s.idle_q1 END AS idle_q1,
           CASE WHEN NOT dt.is_first AND dt.lot IS NOT NULL THEN s.idle_q2 END AS idle_q2,
           CASE WHEN NOT dt.is_first AND dt.lot IS NOT NULL THEN s.idle_q3 END AS idle_q3,
           CASE WHEN NOT dt.is_first AND dt.lot IS NOT NULL THEN s.idle_max END AS idle_max,
           k.k
    FROM detail dt
    LEFT JOIN sample s ON s.ent_id = dt.ent_id AND s.report_date = dt.report_date AND s.lot = dt.lot
    CROSS JOIN k
),
fenced AS (
    SELECT *, idle_q3 - idle_q1 AS idle_iqr, idle_q3 + k * (idle_q3 - idle_q1) AS idle_fence,
           CASE WHEN row_no = 1 OR lot IS NOT DISTINCT FROM lag(lot) OVER (PARTITION BY ent_id, report_date ORDER BY row_no)
                THEN 0 ELSE 1 END AS lot_step
    FROM joined
),
report AS (
    SELECT *, coalesce(idle_s > idle_fence AND idle_fence > 0, false) AS is_outlier,
           CAST(1 + sum(lot_step) OVER (PARTITION BY ent_id, report_date ORDER BY row_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS lot_run
    FROM fenced
)
