-- Report row number of every detail row within its tenant-day.
-- Builds on: detail_rows
SELECT ent_id, report_date, seq, row_no FROM detail
