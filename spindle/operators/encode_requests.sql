-- Fanned-out requests as Base64 JSON, the address only when present.
-- Builds on: fanned_runs
SELECT message_id, ent_id, to_base64(encode(CASE WHEN recv_email_addr IS NULL THEN to_json({'ent_id': ent_id, 'report_date': strftime(report_date, '%Y-%m-%d')}) ELSE to_json({'ent_id': ent_id, 'report_date': strftime(report_date, '%Y-%m-%d'), 'recv_email_addr': recv_email_addr}) END)) AS data FROM fan
