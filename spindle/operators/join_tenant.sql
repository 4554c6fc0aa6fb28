-- Cycles joined to tenants on the exact code.
WITH
c AS (SELECT DISTINCT * FROM cycles)
SELECT c.seq, c.ent_code, t.ent_id, t.ent_name FROM c JOIN tenants t ON t.ent_code = c.ent_code
