"""Hourly load, program comparison and repairs on a few cycles made up here, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import re

from spindle import schemas
from spindle.plans.machine_load import hourly_load, program_comparison
from spindle.plans.repairs import judged_quarantine, with_exact_codes
from spindle.plans.single_report import LABELS, labelled


def at(text):
    return dt.datetime.fromisoformat(f"2026-03-{text}")


def tables(spark, *cycles):
    """Cycles (machine, start, end, and optionally program, active_ms, tenant code) with two tenants and three machines."""
    rows = []
    for seq, (mkey, start, end, *more) in enumerate(cycles, 1):
        program, active, code = (*more, *("P", 1000, "A")[len(more):])
        rows.append((seq, mkey, 1, code, "m", program, None, None, at(start), end and at(end), 1000, active, 0))
    tenants = spark.createDataFrame([(1, "A", "One"), (2, "B ", "Two"), (3, "b", "Three")], schemas.TENANTS)
    return spark.createDataFrame(rows, schemas.CYCLES), tenants, spark.createDataFrame([(k, str(k)) for k in (1, 2, 3)], schemas.MACHINES)


def test_hourly_load(spark):
    found = hourly_load(*tables(
        spark,
        (1, "02 08:50:00", "02 10:10:00"),  # in three hours
        (1, "02 09:00:00", "02 09:30:00"),  # inside the machine's other cycle
        (2, "02 09:10:00", "02 09:20:00"),
        (3, "02 09:20:00", "02 09:20:01.5"),  # starts as machine 2 stops
        (2, "02 23:59:59", "03 00:00:01"),
        (2, "02 12:00:00", "02 12:00:00"), (3, "02 13:00:00", None), (9, "02 14:00:00", "02 15:00:00"),
    )).collect()
    assert {(r.hour_start, r.machines, r.running_s, r.peak_machines) for r in found} == {
        (at("02 08:00"), 1, 600, 1), (at("02 09:00"), 3, 3600 + 600 + 2, 2), (at("02 10:00"), 1, 600, 1),
        (at("02 23:00"), 1, 1, 1), (at("03 00:00"), 1, 1, 1),
    }
    assert len(found) == 5 and {r.ent_id for r in found} == {1}


def test_hourly_load_deals_more_cycles_to_more_tasks(spark):
    cycles, *dimensions = tables(spark, (1, "02 08:50:00", "02 10:10:00"))

    def tasks(log):
        plan = hourly_load(log, *dimensions)._jdf.queryExecution().toString()
        return int(re.search(r"hashpartitioning\(ent_id#\d+L, hour#\d+L, (\d+)\)", plan).group(1))

    assert tasks(cycles.union(cycles).union(cycles)) == 3 * tasks(cycles)


def test_program_comparison(spark):
    day = ("02 08:00", "02 09:00")
    found = program_comparison(*tables(
        spark, (1, *day, "P", 10_000), (1, *day, "P", 13_000), (2, *day, "P", 20_000), (3, *day, "P", 20_000),
        (1, *day, "p", 5000), (2, *day, None, 1), (2, *day, "P", None),
    )).collect()
    assert {tuple(r) for r in found} == {
        (1, "P", 1, 2, 11.5, 11.5, 1, 0.0), (1, "P", 2, 1, 20.0, 11.5, 2, 8.5), (1, "P", 3, 1, 20.0, 11.5, 2, 8.5), (1, "p", 1, 1, 5.0, 5.0, 1, 0.0),
    }


def test_misspelt_codes_are_recovered(spark):
    day = ("02 08:00", "02 09:00", "P", 1)
    cycles, tenants, machines = tables(
        spark, (1, *day, "A"), (1, *day, "a  "), (1, *day, "B"), (1, *day, "C"), (9, *day, "a"), (9, *day, "A"), (9, *day, "B "), (1, *day, " A"), (1, *day, "a\t"),
    )
    judged = judged_quarantine(cycles, tenants, machines)
    assert {(r.seq, r.outcome, r.ent_id) for r in judged.collect()} == {
        (2, "recovered", 1), (3, "ambiguous_tenant", None), (4, "unknown_tenant", None), (5, "unregistered_machine", None),
        (6, "unregistered_machine", None), (7, "unregistered_machine", None), (8, "unknown_tenant", None), (9, "unknown_tenant", None),
    }
    codes = {r.seq: r.ent_code for r in with_exact_codes(cycles, judged).collect()}
    assert codes == {**{r.seq: r.ent_code for r in cycles.collect()}, 2: "A"}


def test_reader_sees_labels_and_durations(spark):
    rows = spark.createDataFrame([(1, "One", 3600, 3661), (2, "One", 43_200, None)], "row_no int, ent_name string, start_sec int, end_sec int")
    shown = labelled("breaks", rows.coalesce(1))
    assert shown.columns == ["ent_name", "start_time", "end_time"]
    assert [tuple(r) for r in shown.collect()] == [("One", "01:00:00", "01:01:01"), ("One", "12:00:00", None)]
    assert [len(LABELS[sheet]) for sheet in ("summary", "detail")] == [21, 14]
