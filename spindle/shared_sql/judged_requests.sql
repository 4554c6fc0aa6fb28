-- Report requests with their status.
-- Builds on: available_days, decoded_requests
registered AS (
    SELECT CASE WHEN cd IS NULL THEN NULL ELSE CAST(coalesce(nullif(regexp_extract(cd, '^\s*([0-9]+)', 1), ''), '0') AS BIGINT) END AS ent_id, min(value_str) AS registered
    FROM ref_codes WHERE grp_cd = 'proc_report_recvs' AND value_str IS NOT NULL GROUP BY 1
),
reqs AS (
    SELECT message_id, is_valid, ent_id, recv_email_addr,
           CASE WHEN regexp_full_match(report_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(report_date_text AS DATE) END AS report_date
    FROM decoded
),
brk AS (SELECT ent_id, count(*) AS n FROM worktimes WHERE type_cd = 'BRK' GROUP BY ent_id),
assessed AS (
    SELECT q.*, t.ent_name,
           CASE WHEN q.recv_email_addr IS NOT NULL THEN q.recv_email_addr ELSE r.registered END AS recipients,
           CASE WHEN NOT q.is_valid THEN 'bad_request'
                WHEN q.ent_id IS NULL OR t.ent_id IS NULL OR t.ent_name IS NULL THEN 'unknown_tenant'
                WHEN (CASE WHEN q.recv_email_addr IS NOT NULL THEN q.recv_email_addr ELSE r.registered END) IS NULL THEN 'no_recipients'
                WHEN coalesce(a.summary_rows, 0) = 0 OR coalesce(a.detail_rows, 0) = 0 THEN 'no_data'
                ELSE 'ready' END AS status,
           a.summary_rows AS s_rows, a.detail_rows AS d_rows, coalesce(brk.n, 0) AS b_rows
    FROM reqs q
    LEFT JOIN tenants t ON t.ent_id = q.ent_id
    LEFT JOIN registered r ON r.ent_id = q.ent_id
    LEFT JOIN avail a ON a.ent_id = q.ent_id AND a.report_date = q.report_date
    LEFT JOIN brk ON brk.ent_id = q.ent_id
),
status AS (
    SELECT *, CAST(CASE status WHEN 'bad_request' THEN 400 WHEN 'ready' THEN 200 ELSE 204 END AS INTEGER) AS code,
           CASE WHEN status = 'ready' THEN s_rows END AS summary_rows,
           CASE WHEN status = 'ready' THEN d_rows END AS detail_rows,
           CASE WHEN status = 'ready' THEN b_rows END AS break_rows
    FROM assessed
)
