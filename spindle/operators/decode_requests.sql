-- Typed members of per-tenant request messages; undecodable ones marked invalid.
-- Builds on: decoded_requests
SELECT message_id, publish_ts, is_valid, ent_id, report_date_text, recv_email_addr FROM decoded
