-- Cycles of known tenants with their report day.
WITH
c AS (SELECT DISTINCT * FROM cycles)
SELECT t.ent_id, c.seq, CAST(c.start_ts AS DATE) AS report_date, c.mkey, c.start_ts FROM c JOIN tenants t ON t.ent_code = c.ent_code
