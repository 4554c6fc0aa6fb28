-- First-cycle flag of every detail row: lowest seq of its machine in the tenant-day.
-- Builds on: detail_rows
SELECT ent_id, seq, report_date, mkey, is_first FROM detail
