-- Reports with cycles that arrived after a later day of their machine, and their outlier marks without those.
-- Builds on: detail_statistics, available_days
WITH
late AS (
    SELECT DISTINCT r.ent_id, r.seq
    FROM report r JOIN firsts f ON f.ent_id = r.ent_id AND f.mkey = r.mkey AND f.report_date > r.report_date
                               AND f.first_seq < r.seq
),
timely AS (
    SELECT r.*, r.seq > min(r.seq) OVER (PARTITION BY r.ent_id, r.report_date, r.mkey) AND r.lot IS NOT NULL AS counts
    FROM report r ANTI JOIN late USING (ent_id, seq)
),
fences AS (
    SELECT ent_id, report_date, lot, quantile_cont(idle_s, 0.75) AS q3, quantile_cont(idle_s, 0.25) AS q1
    FROM timely WHERE counts GROUP BY ALL
),
before AS (
    SELECT t.ent_id, t.report_date, t.seq, t.is_outlier,
           coalesce(t.counts AND t.idle_s > q3 + k * (q3 - q1) AND q3 + k * (q3 - q1) > 0, false) AS was_outlier
    FROM timely t LEFT JOIN fences USING (ent_id, report_date, lot)
),
counted AS (
    SELECT ent_id, report_date, count(*) AS cycles_before, count(*) FILTER (was_outlier) AS outliers_before,
           count(*) FILTER (was_outlier <> is_outlier) AS marks_changed
    FROM before GROUP BY ALL
),
now AS (
    SELECT r.ent_id, r.report_date, count(l.seq) AS late_cycles, count(*) FILTER (r.is_outlier) AS outliers_now
    FROM report r LEFT JOIN late l USING (ent_id, seq) GROUP BY ALL
)
SELECT report_date, ent_id, coalesce(cycles_before, 0) AS cycles_before, late_cycles,
       coalesce(outliers_before, 0) AS outliers_before, outliers_now, coalesce(marks_changed, 0) AS marks_changed
FROM now LEFT JOIN counted USING (ent_id, report_date) JOIN avail a USING (ent_id, report_date)
WHERE late_cycles > 0 AND a.summary_rows > 0 AND a.detail_rows > 0
