"""The detail report on a hand-built tenant-day with known answers.

All rows are made up for the test: first cycles, half-second ties, absolute
waits, zero fences, NULL lots, a cycle in the last second of the day, a machine
that is not registered and a cycle logged out of time order.
"""

from __future__ import annotations

import datetime as dt

import pytest

from spindle import schemas
from spindle.plans.detail import cycle_detail, detail_report

D = dt.datetime


def cycle(seq, mkey, lot, start, period, active, idle):
    return (seq, mkey, lot, "E1", f"M{mkey}", "O1000", 100, seq, start, start + dt.timedelta(milliseconds=period),
            period, active, idle)


CYCLES = [
    cycle(1, 1, 100, D(2024, 1, 15, 8, 0), 60000, 50000, 50400000),
    cycle(2, 1, 100, D(2024, 1, 15, 8, 2), 60500, 50000, 10500),
    cycle(3, 1, 100, D(2024, 1, 15, 8, 4), 60000, 65000, 10000),
    cycle(4, 1, 100, D(2024, 1, 15, 8, 6), 60000, 50000, 12000),
    cycle(5, 1, 100, D(2024, 1, 15, 8, 8), 60000, 50000, 13000),
    cycle(6, 1, 100, D(2024, 1, 15, 8, 11), 60000, 50000, 100000),
    cycle(7, 1, 101, D(2024, 1, 15, 8, 13), 60000, 50000, 30000),
    cycle(8, 2, 200, D(2024, 1, 15, 9, 10), 60000, 50000, 90061000),
    cycle(9, 2, 200, D(2024, 1, 15, 9, 0), 60000, 50000, 0),
    cycle(10, 2, 200, D(2024, 1, 15, 9, 2), 60000, 50000, 0),
    cycle(11, 2, 200, D(2024, 1, 15, 9, 4), 60000, 50000, 0),
    cycle(12, 2, 200, D(2024, 1, 15, 9, 6), 60000, 50000, 0),
    cycle(13, 2, 200, D(2024, 1, 15, 9, 12), 60000, 50000, 50000),
    cycle(14, 3, 300, D(2024, 1, 15, 10, 0), 60000, 50000, 5000),
    cycle(15, 3, None, D(2024, 1, 15, 23, 59, 59), 60000, 50000, 7000),
    cycle(16, 99, 100, D(2024, 1, 15, 11, 0), 60000, 50000, 999000),
    cycle(17, 1, 100, D(2024, 1, 16, 0, 0), 60000, 50000, 1000),
]
#        row_no seq machine is_first idle wait cycle mean std q1 q3 fence outlier lot_run
EXPECTED = [
    (1, 1, 2, True, 50400, 10, 50460, None, None, None, None, None, False, 1),
    (2, 2, 2, False, 11, 11, 71, 29.2, 39.594191, 11.0, 13.0, 16.0, False, 1),
    (3, 3, 2, False, 10, 5, 70, 29.2, 39.594191, 11.0, 13.0, 16.0, False, 1),
    (4, 4, 2, False, 12, 10, 72, 29.2, 39.594191, 11.0, 13.0, 16.0, False, 1),
    (5, 5, 2, False, 13, 10, 73, 29.2, 39.594191, 11.0, 13.0, 16.0, False, 1),
    (6, 6, 2, False, 100, 10, 160, 29.2, 39.594191, 11.0, 13.0, 16.0, True, 1),
    (7, 7, 2, False, 30, 10, 90, 30.0, None, 30.0, 30.0, 30.0, False, 2),
    (8, 14, 7, True, 5, 10, 65, None, None, None, None, None, False, 3),
    (9, 15, 7, False, 7, 10, 67, None, None, None, None, None, False, 4),
    (10, 9, 10, False, 0, 10, 60, 10.0, 22.36068, 0.0, 0.0, 0.0, False, 5),
    (11, 10, 10, False, 0, 10, 60, 10.0, 22.36068, 0.0, 0.0, 0.0, False, 5),
    (12, 11, 10, False, 0, 10, 60, 10.0, 22.36068, 0.0, 0.0, 0.0, False, 5),
    (13, 12, 10, False, 0, 10, 60, 10.0, 22.36068, 0.0, 0.0, 0.0, False, 5),
    (14, 8, 10, True, 90061, 10, 90121, None, None, None, None, None, False, 5),
    (15, 13, 10, False, 50, 10, 110, 10.0, 22.36068, 0.0, 0.0, 0.0, False, 5),
]


@pytest.fixture()
def tables(spark):
    cycles = spark.createDataFrame(CYCLES + CYCLES[:3], schemas.CYCLES)  # three exact repeats
    tenants = spark.createDataFrame([(1, "E1", "T1"), (2, "e1", "T2")], schemas.TENANTS)
    machines = spark.createDataFrame([(1, "2"), (2, "10"), (3, "7A")], schemas.MACHINES)
    codes = spark.createDataFrame([("proc_report_const", "1", "k", None, 1.5)], schemas.REF_CODES)
    return cycles, tenants, machines, codes


def test_hand_computed_detail(tables):
    cycles, tenants, machines, codes = tables
    rows = detail_report(cycles, tenants, machines, codes).collect()
    day = sorted((r for r in rows if r.report_date == dt.date(2024, 1, 15)), key=lambda r: r.row_no)
    got = [
        (r.row_no, r.seq, int(r.machine_no), r.is_first, r.idle_s, r.wait_s, r.cycle_s, r.idle_mean,
         None if r.idle_std is None else round(r.idle_std, 6), r.idle_q1, r.idle_q3, r.idle_fence, r.is_outlier,
         r.lot_run)
        for r in day
    ]
    assert got == EXPECTED
    assert all(r.ent_id == 1 for r in rows)
    nextday = [r for r in rows if r.report_date == dt.date(2024, 1, 16)]
    assert [(r.seq, r.row_no, r.is_first) for r in nextday] == [(17, 1, True)]
    assert {r.row_no: r.idle_hms for r in day}[14] == "25:01:01"
    assert [r.lot_band for r in day][:9] == [1, 1, 1, 1, 1, 1, 0, 1, 0]
    assert [r.is_striped for r in day][:3] == [True, False, True]


def test_cycle_detail_matches_report_columns(tables):
    cycles, tenants, machines, _ = tables
    detail = cycle_detail(cycles, tenants, machines)
    assert detail.count() == 16
    assert detail.select("seq").distinct().count() == 16
