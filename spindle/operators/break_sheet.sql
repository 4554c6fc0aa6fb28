-- The break schedule repeated for every reportable tenant-day.
-- Builds on: available_days
WITH
sched AS (
    SELECT w.ent_id, CAST(row_number() OVER (PARTITION BY w.ent_id ORDER BY w.start_sec NULLS FIRST, w.end_sec NULLS FIRST) AS INTEGER) AS row_no,
           t.ent_name, w.start_sec, w.end_sec
    FROM worktimes w LEFT JOIN tenants t ON t.ent_id = w.ent_id
    WHERE w.type_cd = 'BRK'
)
SELECT a.report_date, s.ent_id, s.row_no, s.ent_name, s.start_sec, s.end_sec FROM avail a JOIN sched s ON s.ent_id = a.ent_id WHERE a.has_report
