-- Registered recipient lists cut at comma plus space, one row per piece.
WITH
l AS (SELECT DISTINCT cd, value_str FROM ref_codes WHERE grp_cd = 'proc_report_recvs' AND value_str IS NOT NULL)
SELECT cd, value_str, CAST(generate_subscripts(string_split(value_str, ', '), 1) - 1 AS INTEGER) AS pos, unnest(string_split(value_str, ', ')) AS address FROM l
