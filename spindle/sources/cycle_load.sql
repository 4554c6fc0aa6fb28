-- One row per distinct cycle with its start date.
WITH
c AS (SELECT DISTINCT * FROM cycles)
SELECT *, CAST(start_ts AS DATE) AS report_date FROM c
