-- Each request's recipients: its override address, else the registered list.
-- Builds on: decoded_requests
WITH
registered AS (
    SELECT CASE WHEN cd IS NULL THEN NULL ELSE CAST(coalesce(nullif(regexp_extract(cd, '^\s*([0-9]+)', 1), ''), '0') AS BIGINT) END AS ent_id, min(value_str) AS registered
    FROM ref_codes WHERE grp_cd = 'proc_report_recvs' AND value_str IS NOT NULL GROUP BY 1
)
SELECT d.message_id, d.ent_id,
       CASE WHEN d.recv_email_addr IS NOT NULL THEN d.recv_email_addr ELSE r.registered END AS recipients,
       CASE WHEN d.recv_email_addr IS NOT NULL THEN 'override' WHEN r.registered IS NOT NULL THEN 'registered' END AS source
FROM decoded d LEFT JOIN registered r ON r.ent_id = d.ent_id
WHERE d.is_valid AND d.ent_id IS NOT NULL
