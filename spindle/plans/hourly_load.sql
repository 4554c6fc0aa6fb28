-- Load of a tenant's machines per clock hour. The number running is counted at every start of a cycle.
-- Builds on: detail_rows
WITH
parts AS (
    SELECT ent_id, mkey, h AS hour_start, greatest(start_ts, h) AS s, least(end_ts, h + INTERVAL 1 HOUR) AS e
    FROM (
        SELECT ent_id, mkey, start_ts, end_ts,
               unnest(generate_series(date_trunc('hour', start_ts), end_ts - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h
        FROM detail WHERE end_ts > start_ts
    )
),
islands AS (
    SELECT *, sum(CASE WHEN s > reach OR reach IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY ent_id, mkey, hour_start ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island
    FROM (
        SELECT *, max(e) OVER (PARTITION BY ent_id, mkey, hour_start ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
        FROM parts
    )
),
runs AS (SELECT ent_id, mkey, hour_start, min(s) AS s, max(e) AS e FROM islands GROUP BY ent_id, mkey, hour_start, island),
at_starts AS (
    SELECT a.ent_id, a.hour_start, a.s, count(DISTINCT b.mkey) AS running
    FROM runs a JOIN runs b ON a.ent_id = b.ent_id AND a.hour_start = b.hour_start AND b.s <= a.s AND b.e > a.s
    GROUP BY a.ent_id, a.hour_start, a.s
),
peaks AS (SELECT ent_id, hour_start, max(running) AS peak FROM at_starts GROUP BY ent_id, hour_start)
SELECT r.ent_id, r.hour_start, count(DISTINCT mkey) AS machines,
       CAST((sum(epoch_us(e) - epoch_us(s)) + 500000) // 1000000 AS BIGINT) AS running_s, any_value(peak) AS peak_machines
FROM runs r JOIN peaks USING (ent_id, hour_start) GROUP BY r.ent_id, r.hour_start
