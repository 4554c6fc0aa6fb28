"""Cycle-level operators: tenant and machine matching, tenant-days and first cycles.

A cycle belongs to a tenant when its ``ent_code`` equals the tenant's code
exactly (case and white space count), and reaches the detail report only when
its machine is registered. A tenant-day is ``(ent_id, report_date)`` with
``report_date`` the calendar date of the start time, so a cycle crossing
midnight stays on its start day. Every group below is keyed by the tenant-day.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.durations import cycle_seconds, ms_to_seconds, seconds_to_hms, wait_seconds
from spindle.functions.numbers import lenient_decimal
from spindle.operators.joins import join_derived

DAY = ["ent_id", "report_date"]


def distinct_cycles(cycles: DataFrame) -> DataFrame:
    """One row per ``seq``: rows that share a sequence number are copies of one cycle."""
    return cycles.dropDuplicates(["seq"])


def with_report_date(rows: DataFrame) -> DataFrame:
    """The report day of a cycle: the calendar date of its start, ``[00:00, 24:00)``."""
    return rows.withColumn("report_date", F.to_date("start_ts"))


def dates_of(rows: DataFrame) -> list[date]:
    """The report dates among ``rows``, one value per calendar day; runs a job."""
    return [r[0] for r in rows.select("report_date").distinct().collect() if r[0] is not None]


def on_dates(cycles: DataFrame, dates: list[date]) -> DataFrame:
    """The cycles that start on or near the given dates, by literals that prune the scan.

    A range on the bare start time skips parts of the raw log, and a list of dates whole
    partitions of a table that has ``report_date``. Ranges up to a week apart are read as
    one, so some other days may remain: callers still match the exact tenant-days.
    """
    spans: list[list[date]] = []
    for day in sorted(dates):
        if spans and day - spans[-1][1] <= timedelta(days=7):
            spans[-1][1] = day
        else:
            spans.append([day, day])
    start = F.col("start_ts")
    ranges = [
        (start >= F.lit(str(first)).cast("timestamp_ntz"))
        & (start < F.lit(str(last + timedelta(days=1))).cast("timestamp_ntz"))
        for first, last in spans
    ]
    near = cycles.where(reduce(or_, ranges, F.lit(False)))
    return near.where(F.col("report_date").isin(dates)) if "report_date" in cycles.columns else near


def join_tenant(cycles: DataFrame, tenants: DataFrame) -> DataFrame:
    """Cycles with the id and display name of every tenant whose code they carry.

    The dimension side is left to the planner: it is broadcast when its measured
    size is under the broadcast threshold and shuffled otherwise.
    """
    return cycles.join(tenants.select("ent_code", "ent_id", "ent_name"), on="ent_code", how="inner")


def join_machine(cycles: DataFrame, machines: DataFrame) -> DataFrame:
    """Cycles of registered machines, with the machine number text as stored."""
    return cycles.join(machines.select("mkey", "machine_no"), on="mkey", how="inner")


def tenant_semi_join(cycles: DataFrame, tenants: DataFrame, ent_id: int) -> DataFrame:
    """Cycles carrying the code of tenant ``ent_id``; each cycle at most once."""
    codes = tenants.where(F.col("ent_id") == F.lit(ent_id)).select("ent_code")
    return cycles.join(codes, on="ent_code", how="left_semi").select(*cycles.columns)


def day_cycles(cycles: DataFrame, tenants: DataFrame) -> DataFrame:
    """Every cycle of a known tenant assigned to its tenant-day; machines are not checked."""
    return with_report_date(join_tenant(distinct_cycles(cycles), tenants))


def first_seq(day_rows: DataFrame) -> DataFrame:
    """Lowest sequence number and cycle count per machine and tenant-day.

    The lowest ``seq`` is the first logged cycle, not the earliest started: late
    rows break time order. Partial aggregation keeps a hot machine-day cheap.
    """
    return day_rows.groupBy(*DAY, "mkey").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n_cycles")
    )


DURATION_COLUMNS = ["period_s", "active_s", "idle_hms", "wait_s", "cycle_s", "idle_s"]


def with_durations(rows: DataFrame) -> DataFrame:
    """Rounded durations of matched cycles: seconds, wait, cycle time and changeover text.

    Applied after the plan's shuffles where possible, so this per-row work runs
    spread over the reduce side rather than in the scan stage. The text is made from
    the finished seconds: with their arithmetic repeated in each of its parts, the generated
    code is too long for the Java compiler, which then interprets it for every row.
    """
    in_seconds = rows.select(
        *[c for c in rows.columns if c not in DURATION_COLUMNS],
        ms_to_seconds(F.col("period_ms")).alias("period_s"),
        ms_to_seconds(F.col("active_ms")).alias("active_s"),
        wait_seconds(F.col("period_ms"), F.col("active_ms")).alias("wait_s"),
        cycle_seconds(F.col("period_ms"), F.col("idle_ms")).alias("cycle_s"),
        ms_to_seconds(F.col("idle_ms")).alias("idle_s"),
    )
    return in_seconds.withColumn("idle_hms", seconds_to_hms(F.col("idle_s")))


def numbered_machines(machines: DataFrame) -> DataFrame:
    """Registered machines with the machine number read as a whole decimal, once per machine."""
    return machines.select("mkey", lenient_decimal(F.col("machine_no")).alias("machine_no"))


def matched_rows(cycles: DataFrame, tenants: DataFrame, machines: DataFrame) -> DataFrame:
    """Cycles joined to their tenants and registered machines, with the report day.

    ``machine_no`` is the numeric machine number; durations are still in
    milliseconds (see :func:`with_durations`). Repeated log rows are still
    present; callers drop them where it costs least.
    """
    joined = join_machine(join_tenant(cycles, tenants), numbered_machines(machines))
    return with_report_date(joined)


def first_seqs(rows: DataFrame) -> DataFrame:
    """Lowest ``seq`` per machine and tenant-day; repeated log rows do not change it."""
    return rows.groupBy(*DAY, "mkey").agg(F.min("seq").alias("_first_seq"))


def with_first_flag(rows: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """``is_first``: the row is its machine's lowest ``seq`` in the tenant-day.

    Computed as an aggregate joined back rather than a window, so a machine-day
    of any size is reduced map-side to one row before it moves. ``firsts`` (from
    :func:`first_seqs`) may come from a narrower branch of the same rows.
    """
    if firsts is None:
        firsts = first_seqs(rows)
    return join_derived(rows, firsts, on=[*DAY, "mkey"], how="inner").withColumn(
        "is_first", F.col("seq") == F.col("_first_seq")
    ).drop("_first_seq")


def unmatched_cycles(cycles: DataFrame, tenants: DataFrame, machines: DataFrame) -> DataFrame:
    """Cycles that reach no report, with the reason they were dropped.

    ``unknown_tenant`` when no tenant has the cycle's code exactly, otherwise
    ``unregistered_machine`` when the machine key is not registered.
    """
    codes = tenants.select("ent_code").distinct().withColumn("_known_code", F.lit(True))
    keys = machines.select("mkey").distinct().withColumn("_known_machine", F.lit(True))
    rows = (
        distinct_cycles(cycles.select("seq", "ent_code", "mkey", "start_ts"))
        .join(codes, on="ent_code", how="left")
        .join(keys, on="mkey", how="left")
    )
    reason = F.when(F.col("_known_code").isNull(), F.lit("unknown_tenant")).when(
        F.col("_known_machine").isNull(), F.lit("unregistered_machine")
    )
    return rows.select("seq", "ent_code", "mkey", "start_ts", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
