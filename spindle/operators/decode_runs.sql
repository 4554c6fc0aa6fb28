-- Typed members of daily run triggers.
-- Builds on: decoded_runs
SELECT message_id, publish_ts, is_valid, report_date_text, only_receive_email FROM runs
