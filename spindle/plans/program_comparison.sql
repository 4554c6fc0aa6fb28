-- Machines of a tenant compared on the same program, by the median of their net machining time.
-- Builds on: detail_rows
WITH
per_machine AS (
    SELECT ent_id, program, mkey, count(*) AS cycle_count, CAST(median(active_s) AS DOUBLE) AS median_active_s
    FROM detail WHERE program IS NOT NULL AND active_s IS NOT NULL GROUP BY ent_id, program, mkey
)
SELECT a.ent_id, a.program, a.mkey, a.cycle_count, a.median_active_s, min(b.median_active_s) AS best_median_s,
       CAST(1 + count(*) FILTER (b.median_active_s < a.median_active_s) AS INTEGER) AS speed_rank,
       a.cycle_count * (a.median_active_s - min(b.median_active_s)) AS excess_s
FROM per_machine a JOIN per_machine b ON a.ent_id = b.ent_id AND a.program = b.program
GROUP BY a.ent_id, a.program, a.mkey, a.cycle_count, a.median_active_s
