-- Run dates with the sentinel resolved to yesterday at UTC+9 as of publication.
-- Builds on: decoded_runs
SELECT message_id, report_date_text, report_date FROM resolved
