-- The stored summary with the lots that only the cycle log has.
-- Builds on: lot_utilisation
WITH
together AS (
    SELECT 'stored' AS source, * FROM lot_reports
    UNION ALL BY NAME
    SELECT 'derived' AS source, report_date, ent_id, mkey, lot, ent_name, machine_no, machine_name, program, part_count, work_start,
           work_end, break_s, net_work_s, load_s, machining_s, down_vs_work_s, down_vs_load_s, util_vs_work, util_vs_load,
           avg_period_s, avg_active_s, avg_idle_s, avg_wait_s, real_cycle_s
    FROM full_summary WHERE lot IS NOT NULL AND (report_date, ent_id, mkey, lot) NOT IN (SELECT (report_date, ent_id, mkey, lot) FROM lot_reports)
)
SELECT report_date, ent_id, mkey, lot, source, ent_name, machine_no, machine_name, program, part_count, work_start, work_end, break_s,
       net_work_s, load_s, machining_s, down_vs_work_s, down_vs_load_s, util_vs_work, util_vs_load, avg_period_s, avg_active_s,
       avg_idle_s, avg_wait_s, real_cycle_s,
       CAST(row_number() OVER (PARTITION BY ent_id, report_date ORDER BY machine_no NULLS FIRST, machine_name NULLS FIRST, work_start NULLS FIRST, mkey, lot) AS INTEGER) AS row_no
FROM together
