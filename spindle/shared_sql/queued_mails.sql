-- The mail of every ready request.
-- Builds on: judged_requests
cfg AS (SELECT coalesce((SELECT min(value_str) FROM ref_codes WHERE grp_cd = 'proc_report_ver_hist' AND cd = '1'), '') AS footer),
mail AS (
    SELECT s.message_id, s.ent_id, s.report_date, s.recipients,
           s.ent_name || ' 일일 가공 리포트 (' || strftime(s.report_date, '%Y-%m-%d') || ')' AS subject,
           strftime(s.report_date, '%Y-%m-%d') || ' ' || s.ent_name || ' 일일가공리포트.xlsx' AS file_name,
           cfg.footer
    FROM status s CROSS JOIN cfg WHERE s.status = 'ready'
)
