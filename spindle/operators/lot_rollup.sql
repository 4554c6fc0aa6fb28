-- Our lot summary from raw cycles per machine, lot and tenant-day.
-- Builds on: lot_groups
SELECT report_date, ent_id, mkey, lot, ent_name, machine_no, machine_name, program, part_count, work_start, work_end, load_s, machining_s FROM g
