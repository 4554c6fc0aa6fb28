-- Every valid run paired with every subscriber.
-- Builds on: fanned_runs
SELECT message_id, ent_id, report_date, recv_email_addr FROM fan
