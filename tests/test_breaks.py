"""Break time inside work spans, from a daily break schedule."""

from __future__ import annotations

import datetime as dt

from spindle import schemas
from spindle.operators.breaks import break_schedule, with_break_seconds

H = 3600
# Made-up schedules: tenants 1-4 share three breaks (one wraps midnight) and a
# working-hours row that must be ignored; tenant 2 has an overlapping extra break.
WORKTIMES = [
    row
    for ent in (1, 2, 3, 4)
    for row in [(ent, "BRK", 10 * H, 10 * H + 600), (ent, "BRK", 12 * H, 13 * H), (ent, "BRK", 23 * H + 1800, 1800),
                (ent, "WRK", 8 * H, 18 * H)]
] + [(2, "BRK", 12 * H + 1800, 13 * H + 900), (1, "BRK", 5 * H, None), (1, "BRK", 6 * H, 6 * H)]
D = dt.datetime


def test_break_overlap_cases(spark):
    spans = [
        (1, D(2024, 1, 15, 9), D(2024, 1, 15, 12, 30), 2400),
        (2, D(2024, 1, 15, 11, 30), D(2024, 1, 15, 14), 4500),
        (1, D(2024, 1, 15, 23), D(2024, 1, 16, 1), 3600),
        (1, D(2024, 1, 15, 0), D(2024, 1, 15, 2), 1800),
        (5, D(2024, 1, 15, 9), D(2024, 1, 15, 18), 0),
        (1, D(2024, 1, 15, 9), D(2024, 1, 18, 9), 3 * (600 + 3600 + 3600)),
        (1, D(2024, 1, 15, 10, 5), D(2024, 1, 15, 10, 5, 0, 500000), 1),
        (1, D(2024, 1, 15, 12), D(2024, 1, 15, 11), 0),
        (1, D(2024, 1, 15, 12), None, None),
    ]
    groups = spark.createDataFrame(
        [(i, e, s, f) for i, (e, s, f, _) in enumerate(spans)], "id int, ent_id bigint, work_start timestamp_ntz, work_end timestamp_ntz"
    )
    worktimes = spark.createDataFrame(WORKTIMES, schemas.WORKTIMES)
    got = {r.id: r.break_s for r in with_break_seconds(groups, worktimes).collect()}
    assert [got[i] for i in range(len(spans))] == [s[3] for s in spans]


def test_break_schedule_numbers_in_start_order(spark):
    worktimes = spark.createDataFrame(WORKTIMES + [(1, "BRK", 10 * H, 10 * H + 600)], schemas.WORKTIMES)
    tenants = spark.createDataFrame([(1, "E1", "T1")], schemas.TENANTS)
    rows = break_schedule(worktimes, tenants).where("ent_id = 1").orderBy("row_no").collect()
    assert [(r.row_no, r.start_sec, r.end_sec) for r in rows] == [
        (1, 5 * H, None), (2, 6 * H, 6 * H), (3, 10 * H, 10 * H + 600), (4, 10 * H, 10 * H + 600),
        (5, 12 * H, 13 * H), (6, 23 * H + 1800, 1800),
    ]
    assert {r.ent_name for r in rows} == {"T1"}
