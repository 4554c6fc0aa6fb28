-- Break rows per tenant in start order with the display name.
WITH
sched AS (
    SELECT w.ent_id, CAST(row_number() OVER (PARTITION BY w.ent_id ORDER BY w.start_sec NULLS FIRST, w.end_sec NULLS FIRST) AS INTEGER) AS row_no,
           t.ent_name, w.start_sec, w.end_sec
    FROM worktimes w LEFT JOIN tenants t ON t.ent_id = w.ent_id
    WHERE w.type_cd = 'BRK'
)
SELECT ent_id, row_no, ent_name, start_sec, end_sec FROM sched
