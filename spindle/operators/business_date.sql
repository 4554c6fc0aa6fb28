-- Local business date, previous day and millisecond local timestamp text at UTC+9.
WITH
m AS (SELECT DISTINCT message_id, publish_ts FROM report_requests)
SELECT message_id, CAST(publish_ts AT TIME ZONE 'UTC' + INTERVAL 9 HOUR AS DATE) AS local_date,
       CAST(CAST(publish_ts AT TIME ZONE 'UTC' + INTERVAL 9 HOUR AS DATE) - INTERVAL 1 DAY AS DATE) AS prev_date,
       strftime(publish_ts AT TIME ZONE 'UTC' + INTERVAL 9 HOUR, '%Y-%m-%d %H:%M:%S.') || lpad(CAST(CAST(floor(microsecond(publish_ts AT TIME ZONE 'UTC') / 1000) AS INTEGER) % 1000 AS VARCHAR), 3, '0') AS local_ts_text
FROM m
