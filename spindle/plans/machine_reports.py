"""Views of single machines: days, weeks and production runs.

All take the flagged detail rows of :func:`spindle.plans.detail.flagged_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.functions.durations import ms_to_seconds
from spindle.operators.breaks import with_break_seconds
from spindle.operators.cycles import DAY
from spindle.operators.numbering import number_rows
from spindle.operators.summary import with_utilisation

MACHINE = ["ent_id", "mkey"]


def machine_days(flagged: DataFrame, worktimes: DataFrame) -> DataFrame:
    """Totals, break time and utilisation per machine and tenant-day, all lots together.

    Changeover leaves out first cycles, which carry the overnight stop. Rows are summed per
    lot first, so that counting lots needs no shuffle of the rows.
    """
    lots = flagged.groupBy(*DAY, "mkey", "lot").agg(
        F.min("ent_name").alias("ent_name"),
        F.min("machine_no").alias("machine_no"),
        F.count(F.lit(1)).alias("parts"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("period_ms").alias("period_ms"),
        F.sum("active_ms").alias("active_ms"),
        F.sum(F.when(~F.col("is_first"), F.col("idle_ms"))).alias("idle_ms"),
    )
    days = lots.groupBy(*DAY, "mkey").agg(
        F.min("ent_name").alias("ent_name"),
        F.min("machine_no").alias("machine_no"),
        F.sum("parts").alias("part_count"),
        F.count("lot").alias("lot_count"),
        F.min("start_ts").alias("work_start"),
        F.max("end_ts").alias("work_end"),
        ms_to_seconds(F.sum("period_ms")).alias("load_s"),
        ms_to_seconds(F.sum("active_ms")).alias("machining_s"),
        ms_to_seconds(F.sum("idle_ms")).alias("changeover_s"),
    )
    return with_utilisation(with_break_seconds(days, worktimes)).select(
        "report_date", "ent_id", "mkey", "ent_name", "machine_no", "part_count", "lot_count", "work_start",
        "work_end", "break_s", "net_work_s", "load_s", "machining_s", "changeover_s", "util_vs_work", "util_vs_load",
    )


def _week(day: str = "report_date"):
    return F.date_trunc("week", F.col(day)).cast("date").alias("week_start")


def machine_weeks(days: DataFrame, marked: DataFrame) -> DataFrame:
    """Utilisation, median changeover and outliers per machine and week, from Monday.

    ``days`` comes from :func:`machine_days`; ``marked`` are detail rows with ``is_outlier``.
    Utilisation divides the week's sums, over days that have both figures. Its change is
    NULL unless the machine also has a row for the week just before.
    """
    both = F.col("machining_s").isNotNull() & F.col("net_work_s").isNotNull()
    work = days.groupBy(*MACHINE, _week()).agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("part_count").alias("part_count"),
        F.sum(F.when(both, F.col("machining_s"))).alias("machining_s"),
        F.sum(F.when(both, F.col("net_work_s"))).alias("net_work_s"),
    ).withColumn("util_vs_work", F.try_divide("machining_s", "net_work_s").cast("double"))
    changeovers = marked.groupBy(*MACHINE, _week()).agg(
        F.percentile(F.when(~F.col("is_first"), F.col("idle_s")), F.lit(0.5)).alias("median_idle_s"),
        F.count_if("is_outlier").alias("outlier_count"),
    )
    in_order = Window.partitionBy(*MACHINE).orderBy("week_start")
    follows = F.lag("week_start").over(in_order) == F.date_sub("week_start", 7)
    change = F.when(follows, F.col("util_vs_work") - F.lag("util_vs_work").over(in_order))
    return work.join(changeovers, [*MACHINE, "week_start"]).withColumn("util_change", change).select(
        "week_start", *MACHINE, "active_days", "part_count", "machining_s", "net_work_s", "util_vs_work",
        "median_idle_s", "outlier_count", "util_change",
    )


def production_runs(flagged: DataFrame) -> DataFrame:
    """One row per unbroken series of cycles of one lot on a machine, across midnight and idle days.

    Cycles without a lot are left out and do not split a run. The changeover of a run's
    first cycle is its setup time, unless it carries the overnight stop.
    """
    rows = flagged.where(F.col("lot").isNotNull()).select(
        *DAY, "mkey", "lot", "start_ts", "end_ts", "seq", "part_no", "plan_qty",
        F.when(~F.col("is_first"), F.col("idle_s")).alias("setup_s"),
    )
    numbered = number_rows(
        rows, by=MACHINE, order=["start_ts", "seq"], slices=[F.col("report_date")], run_of="lot", run_col="run_no"
    )
    return numbered.groupBy(*MACHINE, "run_no", "lot").agg(
        F.min("start_ts").alias("run_start"),
        F.max("end_ts").alias("run_end"),
        F.count(F.lit(1)).alias("cycle_count"),
        F.min_by("setup_s", "row_no").alias("setup_s"),
        F.max("part_no").alias("parts_made"),
        F.max("plan_qty").alias("plan_qty"),
    ).withColumn("plan_ratio", F.try_divide("parts_made", "plan_qty").cast("double"))
