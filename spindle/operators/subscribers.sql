-- Subscribed tenant ids in numeric order.
WITH
subs AS (
    SELECT CASE WHEN cd IS NULL THEN NULL ELSE CAST(coalesce(nullif(regexp_extract(cd, '^\s*([0-9]+)', 1), ''), '0') AS BIGINT) END AS ent_id, min(cd_name) AS ent_name
    FROM ref_codes WHERE grp_cd = 'proc_report_recvs' AND value_str IS NOT NULL GROUP BY 1
)
SELECT ent_id, ent_name, CAST(row_number() OVER (ORDER BY ent_id) AS INTEGER) AS row_no FROM subs
