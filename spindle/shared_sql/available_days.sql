-- Tenant-days with their number of summary and detail rows.
-- Builds on: detail_rows
dcount AS (SELECT ent_id, report_date, count(*) AS detail_rows FROM detail GROUP BY ALL),
scount AS (SELECT ent_id, report_date, count(*) AS summary_rows FROM lot_reports GROUP BY ALL),
avail AS (
    SELECT coalesce(s.ent_id, dc.ent_id) AS ent_id, coalesce(s.report_date, dc.report_date) AS report_date,
           coalesce(s.summary_rows, 0) AS summary_rows, coalesce(dc.detail_rows, 0) AS detail_rows,
           coalesce(s.summary_rows, 0) > 0 AND coalesce(dc.detail_rows, 0) > 0 AS has_report
    FROM scount s FULL OUTER JOIN dcount dc ON s.ent_id = dc.ent_id AND s.report_date = dc.report_date
)
