-- Daily run triggers, decoded once per message, with their report date.
msgs_report_runs AS (SELECT DISTINCT message_id, publish_ts, data FROM report_runs),
bin_report_runs AS (
    SELECT *, CASE WHEN regexp_full_match(data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                   THEN try(from_base64(data)) END AS raw
    FROM msgs_report_runs
),
txt_report_runs AS (SELECT *, try(decode(raw)) AS text FROM bin_report_runs),
obj_report_runs AS (
    SELECT message_id, publish_ts,
           CASE WHEN text IS NOT NULL AND json_valid(text) AND json_type(CAST(text AS JSON)) = 'OBJECT' THEN CAST(text AS JSON) END AS obj
    FROM txt_report_runs
),
runs AS (
    SELECT message_id, publish_ts, obj IS NOT NULL AS is_valid,
           CASE WHEN json_type(obj, '$.report_date') = 'VARCHAR' THEN json_extract_string(obj, '$.report_date') END AS report_date_text,
           CASE WHEN json_type(obj, '$.only_receive_email') = 'VARCHAR' THEN json_extract_string(obj, '$.only_receive_email') END AS only_receive_email
    FROM obj_report_runs
),
resolved AS (
    SELECT *, CASE WHEN report_date_text = '0000-00-00'
                   THEN CAST(CAST(publish_ts AT TIME ZONE 'UTC' + INTERVAL 9 HOUR AS DATE) - INTERVAL 1 DAY AS DATE)
                   WHEN regexp_full_match(report_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(report_date_text AS DATE) END AS report_date
    FROM runs WHERE is_valid
)
