-- Cycles that reach no report, and those that do once misspelt tenant codes are read as meant.
-- The detail rows are stated over the log as it then is.
WITH
meant AS (
    SELECT upper_code, count(*) AS n, min(ent_id) AS ent_id, min(ent_code) AS exact_code
    FROM (SELECT *, translate(rtrim(ent_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS upper_code FROM tenants)
    GROUP BY upper_code
),
lost AS (
    SELECT c.*, CASE WHEN ent_code NOT IN (SELECT ent_code FROM tenants) THEN 'unknown_tenant' ELSE 'unregistered_machine' END AS reason
    FROM (SELECT DISTINCT * FROM cycles) c
    WHERE ent_code NOT IN (SELECT ent_code FROM tenants) OR mkey NOT IN (SELECT mkey FROM machines)
),
judged AS (
    SELECT lost.*, meant.ent_id, exact_code,
           CASE WHEN n IS NULL THEN 'unknown_tenant' WHEN n > 1 AND reason = 'unknown_tenant' THEN 'ambiguous_tenant'
                WHEN mkey NOT IN (SELECT mkey FROM machines) THEN 'unregistered_machine' ELSE 'recovered' END AS outcome
    FROM lost LEFT JOIN meant
      ON upper_code = translate(rtrim(lost.ent_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
),
read_as_meant AS (
    SELECT DISTINCT c.seq, c.mkey, c.lot, CAST(c.start_ts AS DATE) AS report_date, coalesce(j.exact_code, c.ent_code) AS ent_code,
           CASE WHEN c.idle_ms >= 0 THEN (c.idle_ms + 500) // 1000 ELSE -((500 - c.idle_ms) // 1000) END AS idle_s
    FROM cycles c LEFT JOIN judged j ON j.seq = c.seq AND j.outcome = 'recovered'
),
rows AS (
    SELECT r.*, t.ent_id, r.seq = min(r.seq) OVER (PARTITION BY t.ent_id, r.report_date, r.mkey) AS is_first
    FROM read_as_meant r JOIN tenants t USING (ent_code) WHERE r.mkey IN (SELECT mkey FROM machines)
),
fences AS (
    SELECT ent_id, report_date, lot, quantile_cont(idle_s, 0.75) AS q3, quantile_cont(idle_s, 0.25) AS q1
    FROM rows WHERE NOT is_first AND lot IS NOT NULL GROUP BY ent_id, report_date, lot
),
k AS (SELECT min(value_num) AS k FROM ref_codes WHERE grp_cd = 'proc_report_const' AND cd = '1')
SELECT j.seq, j.reason, j.outcome, r.ent_id, r.report_date, r.is_first,
       CASE WHEN r.seq IS NOT NULL THEN coalesce(NOT r.is_first AND r.idle_s > q3 + k * (q3 - q1) AND q3 + k * (q3 - q1) > 0, false) END AS is_outlier
FROM judged j
LEFT JOIN rows r ON r.seq = j.seq AND j.outcome = 'recovered'
LEFT JOIN fences f ON f.ent_id = r.ent_id AND f.report_date = r.report_date AND f.lot = r.lot
CROSS JOIN k
