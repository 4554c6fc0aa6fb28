-- One row per recipient address of every ready request.
-- Builds on: judged_requests
WITH
src AS (
    SELECT s.message_id, s.ent_id, s.recipients,
           CASE WHEN s.recv_email_addr IS NOT NULL THEN 'override' ELSE 'registered' END AS source
    FROM status s WHERE s.status = 'ready'
)
SELECT message_id, ent_id, CAST(generate_subscripts(string_split(recipients, ', '), 1) - 1 AS INTEGER) AS pos, unnest(string_split(recipients, ', ')) AS address, source FROM src
