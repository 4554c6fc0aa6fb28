-- The lines of tenant 1's report for 2026-03-05, all three sheets in one table.
-- Builds on: detail_statistics
WITH
lines AS (
    SELECT 'summary' AS sheet,
           CAST(row_number() OVER (ORDER BY machine_no NULLS FIRST, machine_name NULLS FIRST, work_start NULLS FIRST, mkey, lot) AS INTEGER) AS row_no,
           mkey, lot, machine_no, machine_name, program, work_start AS start_ts, work_end AS end_ts, util_vs_work
    FROM lot_reports WHERE ent_id = 1 AND report_date = DATE '2026-03-05'
    UNION ALL BY NAME
    SELECT 'detail' AS sheet, row_no, mkey, lot, machine_no, mid AS machine_name, program, start_ts, end_ts, idle_s, idle_fence, is_outlier
    FROM report WHERE ent_id = 1 AND report_date = DATE '2026-03-05'
    UNION ALL BY NAME
    SELECT 'breaks' AS sheet, CAST(row_number() OVER (ORDER BY start_sec NULLS FIRST, end_sec NULLS FIRST) AS INTEGER) AS row_no, start_sec, end_sec
    FROM worktimes WHERE ent_id = 1 AND type_cd = 'BRK'
)
SELECT DATE '2026-03-05' AS report_date, CAST(1 AS BIGINT) AS ent_id, sheet, row_no, mkey, lot, machine_no, machine_name, program, start_ts,
       end_ts, util_vs_work, idle_s, idle_fence, is_outlier, start_sec, end_sec
FROM lines
WHERE EXISTS (SELECT 1 FROM lines WHERE sheet = 'summary') AND EXISTS (SELECT 1 FROM lines WHERE sheet = 'detail')
