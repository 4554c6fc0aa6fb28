-- Mean durations per lot group; changeover and cycle time over non-first cycles.
-- Builds on: lot_groups
SELECT report_date, ent_id, mkey, lot, avg_period_s, avg_active_s, avg_idle_s, avg_wait_s, real_cycle_s FROM g
