-- Status and return code of every distinct request.
-- Builds on: judged_requests
SELECT message_id, status, code FROM status
