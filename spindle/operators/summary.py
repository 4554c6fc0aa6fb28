"""The summary sheet: stored upstream figures, or our own derivation from raw cycles.

The stored summary (``lot_reports``) is passed through unchanged. For users
without an upstream system, ``derived_summary`` computes the same 24 columns per
``(tenant-day, machine, lot)`` from the cycles and break schedules. These
formulas are this library's own definitions:

* part count, work span (least start, greatest end), load and machining time
  (sums of milliseconds rounded once), least machine label and program;
* break time inside the work span from the tenant's daily breaks;
* net working time = span - breaks; downtime and utilisation against net
  working time and against load time, unclamped;
* mean durations, changeover and cycle time over non-first cycles only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.durations import ms_to_seconds, round_half_away, wall_clock_seconds
from spindle.operators.breaks import with_break_seconds
from spindle.operators.cycles import DAY
from spindle.operators.ordering import with_summary_order

GROUP = [*DAY, "mkey", "lot"]
SUMMARY_COLUMNS = [
    "report_date",
    "ent_id",
    "mkey",
    "lot",
    "ent_name",
    "machine_no",
    "machine_name",
    "program",
    "part_count",
    "work_start",
    "work_end",
    "break_s",
    "net_work_s",
    "load_s",
    "machining_s",
    "down_vs_work_s",
    "down_vs_load_s",
    "util_vs_work",
    "util_vs_load",
    "avg_period_s",
    "avg_active_s",
    "avg_idle_s",
    "avg_wait_s",
    "real_cycle_s",
]
ROLLUP_COLUMNS = [
    "report_date",
    "ent_id",
    "mkey",
    "lot",
    "ent_name",
    "machine_no",
    "machine_name",
    "program",
    "part_count",
    "work_start",
    "work_end",
    "load_s",
    "machining_s",
]
AVERAGE_COLUMNS = ["avg_period_s", "avg_active_s", "avg_idle_s", "avg_wait_s", "real_cycle_s"]
UTILISATION_COLUMNS = ["net_work_s", "down_vs_work_s", "down_vs_load_s", "util_vs_work", "util_vs_load"]
#: What the reader of the summary sheet sees: every column but the internal keys.
SUMMARY_VIEW_COLUMNS = [c for c in SUMMARY_COLUMNS if c not in ("ent_id", "mkey", "lot")] + ["row_no"]


def summary_report(lot_reports: DataFrame) -> DataFrame:
    """The stored summary of every tenant-day, unchanged, with its report row number."""
    return with_summary_order(lot_reports.select(*SUMMARY_COLUMNS)).select(*SUMMARY_COLUMNS, "row_no")


def summary_view(summary: DataFrame) -> DataFrame:
    return summary.select(*SUMMARY_VIEW_COLUMNS)


def lot_groups(flagged: DataFrame) -> DataFrame:
    """One aggregation over flagged detail rows per (tenant-day, machine, lot).

    A NULL lot forms its own group. Carries the rollup figures and the mean
    durations; partial aggregation runs map-side.
    """
    not_first = ~F.col("is_first")
    return flagged.groupBy(*GROUP).agg(
        F.min("ent_name").alias("ent_name"),
        F.min("machine_no").alias("machine_no"),
        F.min("mid").alias("machine_name"),
        F.min("program").alias("program"),
        F.count(F.lit(1)).alias("part_count"),
        F.min("start_ts").alias("work_start"),
        F.max("end_ts").alias("work_end"),
        ms_to_seconds(F.sum("period_ms")).alias("load_s"),
        ms_to_seconds(F.sum("active_ms")).alias("machining_s"),
        F.avg("period_s").alias("avg_period_s"),
        F.avg("active_s").alias("avg_active_s"),
        F.avg(F.when(not_first, F.col("idle_s"))).alias("avg_idle_s"),
        F.avg("wait_s").alias("avg_wait_s"),
        F.avg(F.when(not_first, F.col("cycle_s"))).alias("real_cycle_s"),
    )


def with_utilisation(groups: DataFrame) -> DataFrame:
    """Net working time, downtimes and utilisation ratios from span, breaks and times.

    A ratio is NULL when its divisor is 0 or NULL; nothing is clamped.
    """
    span = round_half_away(wall_clock_seconds(F.col("work_end")) - wall_clock_seconds(F.col("work_start")))
    net = span - F.col("break_s")
    return (
        groups.withColumn("net_work_s", net)
        .withColumn("down_vs_work_s", F.col("net_work_s") - F.col("machining_s"))
        .withColumn("down_vs_load_s", F.col("load_s") - F.col("machining_s"))
        .withColumn("util_vs_work", F.try_divide(F.col("machining_s"), F.col("net_work_s")).cast("double"))
        .withColumn("util_vs_load", F.try_divide(F.col("machining_s"), F.col("load_s")).cast("double"))
    )


def derived_groups(flagged: DataFrame, worktimes: DataFrame) -> DataFrame:
    """Every derived summary figure per group, without report order."""
    return with_utilisation(with_break_seconds(lot_groups(flagged), worktimes))


def derived_summary(flagged: DataFrame, worktimes: DataFrame) -> DataFrame:
    """The full 24-column summary sheet from raw cycles, numbered like the stored one."""
    groups = derived_groups(flagged, worktimes).select(*SUMMARY_COLUMNS)
    return with_summary_order(groups).select(*SUMMARY_COLUMNS, "row_no")
