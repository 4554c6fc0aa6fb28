-- Detail report of the tenant-days that received cycles in the last twentieth of the log.
-- Builds on: detail_statistics
WITH
position AS (SELECT min(seq) + (max(seq) - min(seq)) * 95 // 100 AS s FROM cycles),
touched AS (SELECT DISTINCT ent_id, report_date FROM detail, position WHERE seq > position.s)
SELECT r.report_date, r.ent_id, r.seq, r.is_first, r.idle_s, r.idle_fence, r.is_outlier, r.row_no, r.lot_run
FROM report r JOIN touched USING (ent_id, report_date)
