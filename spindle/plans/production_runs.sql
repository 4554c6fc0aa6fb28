-- Unbroken series of cycles of one lot on a machine, in time order over all days.
-- Builds on: detail_rows
WITH
steps AS (
    SELECT *, CASE WHEN lot = lag(lot) OVER (PARTITION BY ent_id, mkey ORDER BY start_ts, seq) THEN 0 ELSE 1 END AS step
    FROM detail WHERE lot IS NOT NULL
),
runs AS (
    SELECT *, CAST(sum(step) OVER (PARTITION BY ent_id, mkey ORDER BY start_ts, seq) AS INTEGER) AS run_no FROM steps
)
SELECT ent_id, mkey, run_no, lot, min(start_ts) AS run_start, max(end_ts) AS run_end, count(*) AS cycle_count,
       first(CASE WHEN NOT is_first THEN idle_s END ORDER BY start_ts, seq) AS setup_s,
       max(part_no) AS parts_made, max(plan_qty) AS plan_qty, max(part_no) / nullif(max(plan_qty), 0) AS plan_ratio
FROM runs GROUP BY ent_id, mkey, run_no, lot
