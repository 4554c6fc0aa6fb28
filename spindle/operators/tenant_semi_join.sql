-- Cycles carrying the code of tenant 1.
WITH
c AS (SELECT DISTINCT * FROM cycles)
SELECT seq, ent_code, mkey, start_ts FROM c WHERE ent_code IN (SELECT ent_code FROM tenants WHERE ent_id = 1)
