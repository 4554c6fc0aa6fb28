-- Reports that a daily run asked for, that could be sent, and that no request names.
-- Builds on: judged_runs, decoded_requests
SELECT s.report_date, s.ent_id, min(r.publish_ts) AS asked_at,
       to_base64(encode(to_json({'ent_id': s.ent_id, 'report_date': strftime(s.report_date, '%Y-%m-%d')}))) AS data
FROM status s JOIN runs r USING (message_id)
WHERE s.status = 'ready' AND s.recv_email_addr IS NULL AND NOT EXISTS (
    SELECT 1 FROM decoded d
    WHERE d.is_valid AND d.recv_email_addr IS NULL AND d.ent_id = s.ent_id
      AND d.report_date_text = strftime(s.report_date, '%Y-%m-%d'))
GROUP BY s.report_date, s.ent_id
