-- Cycles of registered machines with the stored machine number.
WITH
c AS (SELECT DISTINCT * FROM cycles)
SELECT c.seq, c.mkey, m.machine_no FROM c JOIN machines m ON m.mkey = c.mkey
