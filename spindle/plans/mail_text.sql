-- Subject, attachment name and body of every ready report mail.
-- Builds on: queued_mails
SELECT message_id, subject, file_name, '일일 가공 리포트를 보내드립니다.' || chr(10) || chr(10) || file_name || ' 파일을 첨부하였습니다.' || chr(10) || chr(10) || footer AS body FROM mail
