-- Detail rows: distinct cycles of a tenant on registered machines, with durations, first-cycle flag and row number.
c AS (SELECT DISTINCT * FROM cycles),
m AS (
    SELECT c.*, t.ent_id, t.ent_name, mc.machine_no AS machine_text, CAST(c.start_ts AS DATE) AS report_date
    FROM c
    JOIN tenants t ON t.ent_code = c.ent_code
    JOIN machines mc ON mc.mkey = c.mkey
),
firsts AS (
    SELECT ent_id, report_date, mkey, min(seq) AS first_seq FROM m GROUP BY ent_id, report_date, mkey
),
d AS (
    SELECT m.report_date, m.seq, m.ent_id, m.mkey, m.lot, m.ent_code, m.ent_name,
           CASE WHEN m.machine_text IS NULL THEN NULL ELSE CAST(round(CAST(coalesce(nullif(regexp_extract(m.machine_text, '^\s*([+-]?[0-9]+(\.[0-9]+)?)', 1), ''), '0') AS DECIMAL(38, 10)), 0) AS DECIMAL(10, 0)) END AS machine_no,
           m.mid, m.program, m.plan_qty, m.part_no, m.start_ts, m.end_ts,
           CASE WHEN m.period_ms >= 0 THEN (m.period_ms + 500) // 1000 ELSE -((500 - (m.period_ms)) // 1000) END AS period_s,
           CASE WHEN m.active_ms >= 0 THEN (m.active_ms + 500) // 1000 ELSE -((500 - (m.active_ms)) // 1000) END AS active_s,
           CASE WHEN m.idle_ms >= 0 THEN (m.idle_ms + 500) // 1000 ELSE -((500 - (m.idle_ms)) // 1000) END AS idle_s,
           (abs(m.period_ms - m.active_ms) + 500) // 1000 AS wait_s,
           CASE WHEN m.period_ms + m.idle_ms >= 0 THEN (m.period_ms + m.idle_ms + 500) // 1000 ELSE -((500 - (m.period_ms + m.idle_ms)) // 1000) END AS cycle_s,
           m.seq = f.first_seq AS is_first,
           m.period_ms, m.active_ms
    FROM m JOIN firsts f USING (ent_id, report_date, mkey)
),
detail AS (
    SELECT report_date, seq, ent_id, mkey, lot, ent_code, ent_name, machine_no, mid, program, plan_qty, part_no,
           start_ts, end_ts, period_s, active_s, CASE WHEN idle_s IS NULL THEN NULL ELSE printf('%s%02d:%02d:%02d', CASE WHEN idle_s < 0 THEN '-' ELSE '' END, abs(idle_s) // 3600, (abs(idle_s) % 3600) // 60, abs(idle_s) % 60) END AS idle_hms,
           wait_s, cycle_s, is_first, idle_s, period_ms, active_ms,
           CAST(row_number() OVER (PARTITION BY ent_id, report_date
                                   ORDER BY machine_no NULLS FIRST, mid NULLS FIRST, start_ts NULLS FIRST, seq) AS INTEGER) AS row_no
    FROM d
)
