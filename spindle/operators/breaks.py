"""Break schedules: the breaks sheet and the daily break profile of each tenant.

A schedule row covers ``[start_sec, end_sec)`` of every calendar day; when the
end is before the start it wraps past midnight. The profile of a tenant is the
union of its break rows as disjoint intervals within one day. At most 43,200
disjoint intervals of positive whole-second length fit into a day, so a profile
is bounded whatever the schedule table holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.functions.durations import round_half_away, second_of_day
from spindle.operators.numbering import number_rows

BREAK_TYPE = "BRK"
DAY_SECONDS = 86400


def break_rows(worktimes: DataFrame) -> DataFrame:
    """Schedule rows of type ``BRK`` exactly; repeated rows stay."""
    return worktimes.where(F.col("type_cd") == BREAK_TYPE)


def break_schedule(worktimes: DataFrame, tenants: DataFrame) -> DataFrame:
    """Each tenant's breaks with its display name, numbered by start then end (NULL first)."""
    names = tenants.select("ent_id", "ent_name")
    rows = break_rows(worktimes).join(names, on="ent_id", how="left")
    numbered = number_rows(
        rows, by=["ent_id"], order=["start_sec", "end_sec"], slices=[F.floor(F.col("start_sec") / 3600)]
    )
    return numbered.select("ent_id", "row_no", "ent_name", "start_sec", "end_sec")


def _piece(lo: Column, hi: Column) -> Column:
    return F.struct(lo.alias("s"), hi.alias("e"))


def break_intervals(worktimes: DataFrame) -> DataFrame:
    """Break rows as intervals within one day, wrapping rows split at midnight.

    Rows with a NULL bound or equal bounds cover nothing and are left out.
    """
    s, e = F.col("start_sec"), F.col("end_sec")
    pieces = F.when(e > s, F.array(_piece(s, e))).otherwise(
        F.array(_piece(s, F.lit(DAY_SECONDS)), _piece(F.lit(0), e))
    )
    rows = break_rows(worktimes).where(s.isNotNull() & e.isNotNull() & (s != e))
    return (
        rows.select("ent_id", F.explode(pieces).alias("iv"))
        .select("ent_id", F.col("iv.s").alias("s"), F.col("iv.e").alias("e"))
        .where(F.col("e") > F.col("s"))
    )


def merged_breaks(worktimes: DataFrame) -> DataFrame:
    """The union of each tenant's break intervals as disjoint intervals."""
    iv = break_intervals(worktimes)
    w = Window.partitionBy("ent_id").orderBy("s", "e")
    reach = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = iv.withColumn("_new", F.when(reach.isNull() | (F.col("s") > reach), 1).otherwise(0))
    grouped = starts.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("ent_id", "_island").agg(F.min("s").alias("s"), F.max("e").alias("e")).drop("_island")


def break_profile(worktimes: DataFrame) -> DataFrame:
    """One row per tenant with breaks: its disjoint intervals and daily break seconds."""
    return merged_breaks(worktimes).groupBy("ent_id").agg(
        F.collect_list(F.struct("s", "e")).alias("intervals"),
        F.sum(F.col("e") - F.col("s")).alias("day_break_s"),
    )


def _covered_before(intervals: Column, day_break_s: Column, ts: Column) -> Column:
    """Break seconds from 1970-01-01 up to wall-clock ``ts`` under a daily profile."""
    x = second_of_day(ts)
    zero = F.lit(0).cast("decimal(18,6)")
    within_day = F.aggregate(
        intervals,
        zero,
        lambda acc, iv: (acc + F.greatest(F.lit(0), F.least(x, iv["e"]) - iv["s"])).cast("decimal(18,6)"),
    )
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("decimal(18,0)")
    return days * day_break_s + within_day


def with_break_seconds(groups: DataFrame, worktimes: DataFrame) -> DataFrame:
    """``break_s``: seconds of ``[work_start, work_end)`` covered by the tenant's breaks.

    Evaluated in closed form per row (break time before the end minus before the
    start), so a span of any length costs one pass over the tenant's profile.
    0 without breaks or for an empty span; NULL when ``work_end`` is NULL.
    """
    joined = groups.join(break_profile(worktimes), on="ent_id", how="left")
    ws, we = F.col("work_start"), F.col("work_end")
    covered = _covered_before(F.col("intervals"), F.col("day_break_s"), we) - _covered_before(
        F.col("intervals"), F.col("day_break_s"), ws
    )
    value = (
        F.when(we.isNull() | ws.isNull(), F.lit(None).cast("bigint"))
        .when(F.col("intervals").isNull() | (we <= ws), F.lit(0).cast("bigint"))
        .otherwise(round_half_away(covered))
    )
    return joined.withColumn("break_s", value).drop("intervals", "day_break_s")


def break_sheet(schedule: DataFrame, days: DataFrame) -> DataFrame:
    """The breaks sheet per tenant-day: the schedule repeated for every given day."""
    return days.select("ent_id", "report_date").join(schedule, on="ent_id", how="inner").select(
        "report_date", "ent_id", "row_no", "ent_name", "start_sec", "end_sec"
    )
