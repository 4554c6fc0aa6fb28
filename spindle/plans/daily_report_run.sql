-- Every run paired with every subscriber and assessed, plus undecodable runs.
-- Builds on: judged_runs
SELECT message_id, ent_id, report_date, status, code, summary_rows, detail_rows, break_rows FROM status
UNION ALL
SELECT message_id, NULL, NULL, 'bad_request', 400, NULL, NULL, NULL FROM runs WHERE NOT is_valid
