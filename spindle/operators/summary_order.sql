-- Report row order of the stored summary.
SELECT report_date, ent_id, mkey, lot, CAST(row_number() OVER (PARTITION BY ent_id, report_date ORDER BY machine_no NULLS FIRST, machine_name NULLS FIRST, work_start NULLS FIRST, mkey, lot) AS INTEGER) AS row_no FROM lot_reports
