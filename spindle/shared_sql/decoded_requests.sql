-- Report requests, decoded once per message.
msgs_report_requests AS (SELECT DISTINCT message_id, publish_ts, data FROM report_requests),
bin_report_requests AS (
    SELECT *, CASE WHEN regexp_full_match(data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                   THEN try(from_base64(data)) END AS raw
    FROM msgs_report_requests
),
txt_report_requests AS (SELECT *, try(decode(raw)) AS text FROM bin_report_requests),
obj_report_requests AS (
    SELECT message_id, publish_ts,
           CASE WHEN text IS NOT NULL AND json_valid(text) AND json_type(CAST(text AS JSON)) = 'OBJECT' THEN CAST(text AS JSON) END AS obj
    FROM txt_report_requests
),
decoded AS (
    SELECT message_id, publish_ts, obj IS NOT NULL AS is_valid, CASE WHEN json_type(obj, '$.ent_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$.ent_id') AS BIGINT) WHEN json_type(obj, '$.ent_id') = 'VARCHAR' AND regexp_full_match(regexp_replace(json_extract_string(obj, '$.ent_id'), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(json_extract_string(obj, '$.ent_id'), '^\s+|\s+$', '', 'g') AS BIGINT) END AS ent_id,
           CASE WHEN json_type(obj, '$.report_date') = 'VARCHAR' THEN json_extract_string(obj, '$.report_date') END AS report_date_text,
           CASE WHEN json_type(obj, '$.recv_email_addr') = 'VARCHAR' THEN json_extract_string(obj, '$.recv_email_addr') END AS recv_email_addr
    FROM obj_report_requests
)
