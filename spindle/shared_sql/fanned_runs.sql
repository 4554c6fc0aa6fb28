-- Valid runs with every subscriber.
-- Builds on: decoded_runs
subs AS (
    SELECT CASE WHEN cd IS NULL THEN NULL ELSE CAST(coalesce(nullif(regexp_extract(cd, '^\s*([0-9]+)', 1), ''), '0') AS BIGINT) END AS ent_id, min(cd_name) AS ent_name
    FROM ref_codes WHERE grp_cd = 'proc_report_recvs' AND value_str IS NOT NULL GROUP BY 1
),
fan AS (SELECT r.message_id, s.ent_id, r.report_date, r.only_receive_email AS recv_email_addr FROM resolved r CROSS JOIN subs s)
