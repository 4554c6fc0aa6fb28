-- Lot runs in report row order and the alternating band.
-- Builds on: detail_statistics
SELECT ent_id, seq, row_no, lot_run, CAST(lot_run % 2 AS INTEGER) AS lot_band FROM report
