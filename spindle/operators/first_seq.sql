-- Lowest seq and cycle count per machine in each tenant-day.
WITH
c AS (SELECT DISTINCT * FROM cycles)
SELECT t.ent_id, CAST(c.start_ts AS DATE) AS report_date, c.mkey, min(c.seq) AS first_seq, count(*) AS n_cycles
FROM c JOIN tenants t ON t.ent_code = c.ent_code GROUP BY 1, 2, 3
