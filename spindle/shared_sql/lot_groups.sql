-- Detail rows summed per tenant-day, machine and lot.
-- Builds on: detail_rows
g AS (
    SELECT report_date, ent_id, mkey, lot, min(ent_name) AS ent_name, min(machine_no) AS machine_no,
           min(mid) AS machine_name, min(program) AS program, count(*) AS part_count,
           min(start_ts) AS work_start, max(end_ts) AS work_end,
           CASE WHEN sum(period_ms) >= 0 THEN (sum(period_ms) + 500) // 1000 ELSE -((500 - (sum(period_ms))) // 1000) END AS load_s, CASE WHEN sum(active_ms) >= 0 THEN (sum(active_ms) + 500) // 1000 ELSE -((500 - (sum(active_ms))) // 1000) END AS machining_s,
           avg(period_s) AS avg_period_s, avg(active_s) AS avg_active_s,
           avg(CASE WHEN NOT is_first THEN idle_s END) AS avg_idle_s, avg(wait_s) AS avg_wait_s,
           avg(CASE WHEN NOT is_first THEN cycle_s END) AS real_cycle_s
    FROM detail GROUP BY report_date, ent_id, mkey, lot
)
