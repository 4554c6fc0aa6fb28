-- Fence multiplier and mail footer as exactly one row.
SELECT (SELECT min(value_num) FROM ref_codes WHERE grp_cd = 'proc_report_const' AND cd = '1') AS k,
       coalesce((SELECT min(value_str) FROM ref_codes WHERE grp_cd = 'proc_report_ver_hist' AND cd = '1'), '') AS footer
