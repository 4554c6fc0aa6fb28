-- One outbox row per ready request.
-- Builds on: queued_mails
SELECT message_id, ent_id, report_date, string_split(recipients, ', ') AS recipients, subject, file_name, '일일 가공 리포트를 보내드립니다.' || chr(10) || chr(10) || file_name || ' 파일을 첨부하였습니다.' || chr(10) || chr(10) || footer AS body, file_name AS attachment FROM mail
