-- Stripes on odd report rows.
-- Builds on: detail_rows
SELECT ent_id, seq, row_no, row_no % 2 = 1 AS is_striped FROM detail
