"""The detail sheet: every cycle of every tenant-day with durations, flags and statistics.

``detail_report`` reads the log three times: a narrow pass writes the changeover of
every cycle, which gives first cycles and lot statistics; the returned plan reads whole
rows, exchanges them once on ``(tenant-day, slice)`` for their numbers, and reads the
slice keys alone for the offsets of the slices. First cycles and lot statistics reach the
rows with those offsets, so no join exchanges whole rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.functions.durations import ms_to_seconds
from spindle.operators.codes import config_values
from spindle.operators.cycles import (
    DAY,
    dates_of,
    distinct_cycles,
    first_seqs,
    matched_rows,
    on_dates,
    with_durations,
    with_first_flag,
)
from spindle.operators.joins import materialise
from spindle.operators.lot_stats import STAT_COLUMNS, lot_statistics, with_lot_marks, with_lot_statistics
from spindle.operators.ordering import with_detail_order

CYCLE_DETAIL_COLUMNS = [
    "report_date",
    "seq",
    "ent_id",
    "mkey",
    "lot",
    "ent_code",
    "ent_name",
    "machine_no",
    "mid",
    "program",
    "plan_qty",
    "part_no",
    "start_ts",
    "end_ts",
    "period_s",
    "active_s",
    "idle_hms",
    "wait_s",
    "cycle_s",
    "is_first",
    "idle_s",
]
DETAIL_REPORT_COLUMNS = [
    *CYCLE_DETAIL_COLUMNS,
    *STAT_COLUMNS,
    "is_outlier",
    "row_no",
    "lot_run",
    "lot_band",
    "is_striped",
]
#: What the reader of the detail sheet sees; keys, flags and statistics are hidden.
DETAIL_VIEW_COLUMNS = [
    "report_date",
    "ent_name",
    "machine_no",
    "mid",
    "program",
    "plan_qty",
    "part_no",
    "start_ts",
    "end_ts",
    "period_s",
    "active_s",
    "idle_hms",
    "wait_s",
    "cycle_s",
    "row_no",
]


SAMPLE_COLUMNS = ["ent_id", "report_date", "mkey", "lot", "seq", "idle_ms"]


def flagged_rows(cycles: DataFrame, tenants: DataFrame, machines: DataFrame) -> DataFrame:
    """Distinct detail rows with the first-cycle flag, in no particular order.

    The lowest ``seq`` per machine-day is taken from the undeduplicated rows, whose
    repeats cannot change a minimum, so it needs no shuffle of whole rows.
    """
    firsts = first_seqs(matched_rows(cycles, tenants, machines))
    rows = with_first_flag(matched_rows(distinct_cycles(cycles), tenants, machines), firsts)
    return with_durations(rows)


def _matched(cycles: DataFrame, tenants: DataFrame, machines: DataFrame, days: DataFrame | None) -> DataFrame:
    if days is not None:
        cycles = on_dates(cycles, dates_of(days))
    rows = matched_rows(cycles, tenants, machines)
    if days is not None:
        rows = rows.join(days.select("ent_id", "report_date"), on=["ent_id", "report_date"], how="left_semi")
    return rows


def ordered_rows(
    cycles: DataFrame, tenants: DataFrame, machines: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Distinct detail rows with report order and the first-cycle flag.

    With ``days``, only those tenant-days are built (a semi-join before any shuffle).
    """
    rows = _matched(cycles, tenants, machines, days)
    return with_durations(_first_flagged(with_detail_order(rows, facts=[("mkey", first_seqs(rows))])))


def _first_flagged(rows: DataFrame) -> DataFrame:
    return rows.withColumn("is_first", F.col("seq") == F.col("_first_seq")).drop("_first_seq")


def cycle_detail(cycles: DataFrame, tenants: DataFrame, machines: DataFrame) -> DataFrame:
    """The detail query: one row per (tenant, cycle) with ``row_no`` in report order."""
    return ordered_rows(cycles, tenants, machines).select(*CYCLE_DETAIL_COLUMNS, "row_no")


def config_multiplier(ref_codes: DataFrame) -> Column:
    """The fence multiplier from the code table as a literal (NULL when the table has none)."""
    k, _ = config_values(ref_codes)
    return F.lit(k).cast("double")


def _multiplier(ref_codes: DataFrame | None, k: float | None) -> Column:
    """The fence multiplier as given explicitly or read from the code table."""
    if k is not None:
        return F.lit(float(k))
    if ref_codes is None:
        raise ValueError("give the code table or an explicit fence multiplier")
    return config_multiplier(ref_codes)


def detail_report(
    cycles: DataFrame,
    tenants: DataFrame,
    machines: DataFrame,
    ref_codes: DataFrame | None = None,
    k: float | None = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """The full detail sheet for all tenants and days (or just ``days``).

    Runs jobs when called: they write each cycle's changeover with its first-cycle flag and
    the lot statistics made from it. Whole rows are shuffled once, for report order.
    """
    if days is not None:
        days = materialise(days.select(*DAY).distinct())  # several reads of the log are limited to them
    rows = _matched(cycles, tenants, machines, days)
    sample = materialise(changeovers(rows))
    firsts = sample.where("is_first").select(*DAY, "mkey", F.col("seq").alias("_first_seq"))
    stats = materialise(lot_statistics(sample).drop("n_values"))
    ordered = with_detail_order(rows, facts=[("mkey", firsts), ("lot", stats)])
    return with_lot_marks(with_durations(_first_flagged(ordered)), _multiplier(ref_codes, k)).select(*DETAIL_REPORT_COLUMNS)


def changeovers(rows: DataFrame) -> DataFrame:
    """Changeover and first-cycle flag of every distinct cycle, from one pass over matched rows.

    A machine-day is one group: the cycles that a machine can run in a day bound it.
    """
    machine_day = Window.partitionBy(*DAY, "mkey")
    flagged = rows.select(*SAMPLE_COLUMNS).withColumn("is_first", F.col("seq") == F.min("seq").over(machine_day))
    return flagged.dropDuplicates([*DAY, "mkey", "seq"]).select(
        *DAY, "mkey", "lot", "seq", "is_first", ms_to_seconds(F.col("idle_ms")).alias("idle_s")
    )


def lot_statistics_rows(
    cycles: DataFrame,
    tenants: DataFrame,
    machines: DataFrame,
    ref_codes: DataFrame | None = None,
    k: float | None = None,
) -> DataFrame:
    """Detail rows with statistics but without report order (no ordering exchange)."""
    return with_lot_statistics(flagged_rows(cycles, tenants, machines), _multiplier(ref_codes, k))


def detail_view(detail: DataFrame) -> DataFrame:
    """The reader's view of the detail sheet."""
    return detail.select(*DETAIL_VIEW_COLUMNS)


def changeover_outliers(detail: DataFrame) -> DataFrame:
    """Cycles whose changeover lies above their lot's positive upper fence."""
    return detail.where(F.col("is_outlier")).select(
        "ent_id", "report_date", "seq", "mkey", "lot", "idle_s", "idle_q3", "idle_fence"
    )


def affected_days(rows: DataFrame, after_seq: int | Column) -> DataFrame:
    """Tenant-days holding a cycle logged after position ``after_seq``."""
    bound = after_seq if isinstance(after_seq, Column) else F.lit(after_seq)
    return rows.where(F.col("seq") > bound).select("ent_id", "report_date").distinct()


def refreshed_detail(
    cycles: DataFrame,
    tenants: DataFrame,
    machines: DataFrame,
    ref_codes: DataFrame,
    after_seq: int,
) -> DataFrame:
    """The whole detail report of every tenant-day that received cycles after ``after_seq``.

    The touched days are found first and the cycles restricted to them before
    any ordering or statistics, so untouched days cost one narrow scan only.
    """
    touched = affected_days(matched_rows(cycles, tenants, machines), after_seq)
    return detail_report(cycles, tenants, machines, ref_codes, days=touched)
