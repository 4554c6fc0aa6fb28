-- Machines summed per tenant-day over all lots, with break time and utilisation.
-- Builds on: detail_rows
machine_totals AS (
    SELECT d.report_date, d.ent_id, d.mkey, min(d.ent_name) AS ent_name, min(d.machine_no) AS machine_no,
           count(*) AS part_count, count(DISTINCT d.lot) AS lot_count,
           min(d.start_ts) AS work_start, max(d.end_ts) AS work_end,
           CAST(round(sum(d.period_ms) / 1000) AS BIGINT) AS load_s,
           CAST(round(sum(d.active_ms) / 1000) AS BIGINT) AS machining_s,
           CAST(round(sum(m.idle_ms) FILTER (NOT d.is_first) / 1000) AS BIGINT) AS changeover_s
    FROM detail d JOIN m USING (ent_id, seq) GROUP BY ALL
),
day_breaks AS (
    SELECT ent_id, start_sec AS s, CASE WHEN end_sec > start_sec THEN end_sec ELSE 86400 END AS e
    FROM worktimes WHERE type_cd = 'BRK' AND start_sec <> end_sec
    UNION ALL
    SELECT ent_id, 0, end_sec FROM worktimes WHERE type_cd = 'BRK' AND end_sec < start_sec
),
machine_breaks AS (
    SELECT t.report_date, t.ent_id, t.mkey,
           greatest(t.work_start, t.day + to_seconds(s)) AS lo, least(t.work_end, t.day + to_seconds(e)) AS hi
    FROM (SELECT *, unnest(generate_series(date_trunc('day', work_start), work_end, INTERVAL 1 DAY)) AS day
          FROM machine_totals) t
    JOIN day_breaks USING (ent_id)
),
machine_reach AS (
    SELECT *, max(hi) OVER (PARTITION BY report_date, ent_id, mkey ORDER BY lo, hi
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM machine_breaks WHERE hi > lo
),
machine_rest AS (
    SELECT report_date, ent_id, mkey,
           sum(epoch_us(hi) - epoch_us(greatest(lo, coalesce(reach, lo)))) FILTER (reach IS NULL OR hi > reach) AS us
    FROM machine_reach GROUP BY ALL
),
machine_days AS (
    SELECT *, machining_s / nullif(net_work_s, 0) AS util_vs_work,
           machining_s / nullif(load_s, 0) AS util_vs_load
    FROM (SELECT t.*, CASE WHEN work_end IS NOT NULL THEN CAST(round(coalesce(us, 0) / 1000000) AS BIGINT) END AS break_s,
                 CAST(round((epoch_us(work_end) - epoch_us(work_start)) / 1000000) AS BIGINT) - break_s AS net_work_s
          FROM machine_totals t LEFT JOIN machine_rest USING (report_date, ent_id, mkey)) t
)
