"""Machine days, weeks, production runs and audits on small tables with known answers (rows made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from spindle import schemas
from spindle.operators.cycles import on_dates
from spindle.operators.summary import ROLLUP_COLUMNS, lot_groups
from spindle.plans.audits import report_corrections, summary_audit
from spindle.plans.detail import flagged_rows
from spindle.plans.machine_reports import machine_days, machine_weeks, production_runs
from spindle.plans.reports import ReportInputs

MONDAY = dt.datetime(2024, 1, 15)


def cycle(seq, lot, day, hour, idle, part=None):
    start = MONDAY + dt.timedelta(days=day, hours=hour)
    return (seq, 1, lot, "E1", "M1", "O1000", 10, part, start, start + dt.timedelta(hours=1), 3_600_000, 1_800_000, idle)


CYCLES = [
    cycle(1, 7, 0, 8, 9_000_000, 1),
    cycle(2, 7, 0, 10, 10_500, 2),
    cycle(3, None, 0, 12, 20_000),
    cycle(4, 8, 0, 14, 30_000, 1),
    cycle(5, 8, 7, 8, 9_000_000, 2),
    cycle(6, 7, 7, 10, 40_000, 5),
    cycle(7, 7, 0, 16, 5_000_000, 3),  # arrives after the machine's next working day began
]


@pytest.fixture()
def inputs(spark):
    lots = [(MONDAY.date(), 1, 1, 7, 3, 10_000), (MONDAY.date(), 1, 1, 99, 1, 60)]
    stored = spark.createDataFrame(lots, "report_date date, ent_id long, mkey long, lot long, part_count long, load_s long")
    missing = [f for f in schemas.LOT_REPORTS.fields if f.name not in stored.columns]
    for field in missing:
        stored = stored.selectExpr("*", f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}")
    return ReportInputs(
        spark.createDataFrame(CYCLES + CYCLES[:2], schemas.CYCLES),
        spark.createDataFrame([(1, "E1", "T1")], schemas.TENANTS),
        spark.createDataFrame([(1, "2")], schemas.MACHINES),
        spark.createDataFrame([(1, "BRK", 36_000, 37_800), (1, "BRK", 37_000, 37_800)], schemas.WORKTIMES),
        spark.createDataFrame([("proc_report_const", "1", "k", None, 1.5)], schemas.REF_CODES),
        stored,
    )


@pytest.fixture()
def flagged(inputs):
    return flagged_rows(inputs.cycles, inputs.tenants, inputs.machines)


def test_machine_day_counts_a_break_once(inputs, flagged):
    day = machine_days(flagged, inputs.worktimes).orderBy("report_date").first()
    assert (day.part_count, day.lot_count, day.load_s, day.machining_s) == (5, 2, 18_000, 9_000)
    assert day.changeover_s == 5_061  # 5,060.5 seconds, without the overnight stop
    assert (day.break_s, day.net_work_s) == (1_800, 9 * 3_600 - 1_800)
    assert day.util_vs_load == 0.5


def test_weeks_compare_with_the_week_before(inputs, flagged):
    marked = flagged.selectExpr("*", "seq = 7 AS is_outlier")
    first, second = machine_weeks(machine_days(flagged, inputs.worktimes), marked).orderBy("week_start").collect()
    assert (first.week_start, first.outlier_count, first.util_change) == (MONDAY.date(), 1, None)
    assert first.median_idle_s == 25.0
    assert second.util_change == pytest.approx(second.util_vs_work - first.util_vs_work)


def test_runs_pass_midnight_and_cycles_without_a_lot(flagged):
    runs = [(r.run_no, r.lot, r.cycle_count, r.setup_s, r.parts_made, r.plan_ratio)
            for r in production_runs(flagged).orderBy("run_no").collect()]
    assert runs == [(1, 7, 2, None, 2, 0.2), (2, 8, 1, 30, 1, 0.1), (3, 7, 1, 5_000, 3, 0.3),
                    (4, 8, 1, None, 2, 0.2), (5, 7, 1, 40, 5, 0.5)]


def test_audit_keeps_lots_of_either_side(inputs, flagged):
    rows = summary_audit(inputs.lot_reports, lot_groups(flagged).select(*ROLLUP_COLUMNS)).collect()
    found = {(r.report_date.day, r.lot): (r.status, r.part_diff, r.load_diff_s, r.machining_diff_s) for r in rows}
    assert found[15, 7] == ("both", 0, -800, None)
    assert found[15, 99] == ("only_stored", None, None, None)
    assert found[15, None][0] == found[22, 7][0] == "only_log"
    assert len(rows) == 6


def test_late_cycles_outdate_their_day_only(inputs):
    (row,) = report_corrections(inputs).collect()
    assert (row.report_date, row.cycles_before, row.late_cycles) == (MONDAY.date(), 4, 1)
    assert (row.outliers_before, row.outliers_now, row.marks_changed) == (0, 0, 0)


def test_asked_dates_reach_the_scan(spark, inputs, scratch_dir):
    inputs.cycles.write.parquet(scratch_dir + "/cycles")
    rows = on_dates(spark.read.parquet(scratch_dir + "/cycles"), [MONDAY.date()])
    assert {r.seq for r in rows.collect()} == {1, 2, 3, 4, 7}
    assert "GreaterThanOrEqual(start_ts,2024-01-15T00:00)" in rows._jdf.queryExecution().executedPlan().toString()
    assert on_dates(inputs.cycles, []).count() == 0
