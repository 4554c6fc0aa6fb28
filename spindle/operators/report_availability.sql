-- Tenant-days with a stored summary or detail rows, their counts and whether both exist.
-- Builds on: available_days
SELECT ent_id, report_date, summary_rows, detail_rows, has_report FROM avail
