"""Which tenant-days can be reported: both a stored summary and detail rows exist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.operators.cycles import DAY, dates_of, join_machine, join_tenant, on_dates, with_report_date


def detail_counts(
    cycles: DataFrame, tenants: DataFrame, machines: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Detail rows per tenant-day: distinct cycles of the tenant on registered machines.

    With ``days``, only those tenant-days are counted; the restriction is a
    semi-join applied before the distinct step, so other days never shuffle, and
    their dates, which a job finds first, prune the scan.
    """
    if days is not None:
        cycles = on_dates(cycles, dates_of(days))
    narrow = cycles.select("seq", "ent_code", "mkey", "start_ts")
    rows = with_report_date(join_machine(join_tenant(narrow, tenants), machines))
    if days is not None:
        rows = rows.join(days.select(*DAY), on=DAY, how="left_semi")
    return rows.select(*DAY, "seq").distinct().groupBy(*DAY).agg(F.count(F.lit(1)).alias("detail_rows"))


def summary_counts(lot_reports: DataFrame, days: DataFrame | None = None) -> DataFrame:
    if days is not None:
        lot_reports = lot_reports.join(days.select(*DAY), on=DAY, how="left_semi")
    return lot_reports.groupBy(*DAY).agg(F.count(F.lit(1)).alias("summary_rows"))


def report_availability(lot_reports: DataFrame, detail_rows: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Per tenant-day with either table: both counts and whether a report can be sent."""
    both = summary_counts(lot_reports, days).join(detail_rows, on=DAY, how="full_outer")
    return both.select(
        *DAY,
        F.coalesce(F.col("summary_rows"), F.lit(0)).alias("summary_rows"),
        F.coalesce(F.col("detail_rows"), F.lit(0)).alias("detail_rows"),
    ).withColumn("has_report", (F.col("summary_rows") > 0) & (F.col("detail_rows") > 0))
