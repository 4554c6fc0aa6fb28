-- Cycles reaching no detail row, with the reason.
WITH
c AS (SELECT DISTINCT * FROM cycles)
SELECT seq, ent_code, mkey, start_ts,
       CASE WHEN ent_code NOT IN (SELECT ent_code FROM tenants) THEN 'unknown_tenant' ELSE 'unregistered_machine' END AS reason
FROM c
WHERE ent_code NOT IN (SELECT ent_code FROM tenants) OR mkey NOT IN (SELECT mkey FROM machines)
