"""Checks of what was reported: missing requests, outdated reports, differing summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.operators.availability import detail_counts, report_availability
from spindle.operators.cycles import DAY, first_seqs, with_first_flag
from spindle.operators.joins import join_derived, materialise
from spindle.operators.lot_stats import with_lot_statistics
from spindle.operators.requests import decode_requests, decode_runs, encode_requests, fan_out, with_request_date
from spindle.plans.detail import config_multiplier, flagged_rows
from spindle.plans.reports import ReportInputs, assess, ready_rows


def summary_audit(lot_reports: DataFrame, rollup: DataFrame) -> DataFrame:
    """Stored summary against the log, per lot of a machine and tenant-day.

    Differences are stored minus logged. A group of cycles without a lot matches nothing.
    """
    keys = ["report_date", "ent_id", "mkey", "lot"]
    figures = ["part_count", "load_s", "machining_s"]
    stored = lot_reports.select(*keys, *[F.col(c).alias(f"stored_{c}") for c in figures], F.lit(True).alias("is_stored"))
    logged = rollup.select(*keys, *figures, F.lit(True).alias("is_logged"))
    status = F.when(F.col("is_logged").isNull(), "only_stored").when(F.col("is_stored").isNull(), "only_log")
    return stored.join(logged, keys, "full_outer").select(
        *keys,
        status.otherwise("both").alias("status"),
        (F.col("stored_part_count") - F.col("part_count")).alias("part_diff"),
        (F.col("stored_load_s") - F.col("load_s")).alias("load_diff_s"),
        (F.col("stored_machining_s") - F.col("machining_s")).alias("machining_diff_s"),
    )


def lost_requests(report_runs: DataFrame, report_requests: DataFrame, inputs: ReportInputs) -> DataFrame:
    """Tenant-days that a run asked for and that could be sent, but that no request names.

    Runs and requests with an address of their own do not count: they serve no registered
    recipient. ``data`` is the request to send again.
    """
    runs = decode_runs(report_runs)
    asked = (
        fan_out(runs, inputs.ref_codes)
        .where(F.col("recv_email_addr").isNull())
        .join(runs.select("message_id", "publish_ts"), "message_id")
        .groupBy(*DAY)
        .agg(F.min("publish_ts").alias("asked_at"))
    )
    arrived = with_request_date(decode_requests(report_requests)).where(
        F.col("is_valid") & F.col("recv_email_addr").isNull()
    )
    missing = asked.join(arrived, DAY, "left_anti").select(
        *DAY, "asked_at", F.lit(None).cast("string").alias("recv_email_addr"), F.lit(True).alias("is_valid")
    )
    lost = ready_rows(assess(missing, inputs)).select(*DAY, "asked_at", F.lit(None).cast("string").alias("recv_email_addr"))
    return encode_requests(lost).select("report_date", "ent_id", "asked_at", "data")


def with_late_mark(flagged: DataFrame) -> DataFrame:
    """``is_late``: the machine had logged a later day before this cycle arrived.

    The first position of every later day decides, so one row per machine-day is enough.
    """
    later = Window.partitionBy("ent_id", "mkey").orderBy(F.desc("report_date")).rowsBetween(Window.unboundedPreceding, -1)
    days = first_seqs(flagged).select(*DAY, "mkey", F.min("_first_seq").over(later).alias("_later_day_from"))
    marked = join_derived(flagged, days, [*DAY, "mkey"])
    return marked.withColumn("is_late", F.coalesce(F.col("seq") > F.col("_later_day_from"), F.lit(False))).drop(
        "_later_day_from"
    )


def report_corrections(inputs: ReportInputs) -> DataFrame:
    """Reportable tenant-days with late cycles, and their outlier marks with and without them."""
    cycles, tenants, machines = inputs.cycles, inputs.tenants, inputs.machines
    marked = with_late_mark(flagged_rows(cycles, tenants, machines))
    narrow = materialise(marked.select(*DAY, "mkey", "lot", "seq", "idle_s", "is_first", "is_late"))
    touched = materialise(narrow.where("is_late").select(*DAY).distinct())
    available = report_availability(inputs.lot_reports, detail_counts(cycles, tenants, machines, touched), touched)
    rows = narrow.join(available.where("has_report"), DAY, "left_semi")
    k = config_multiplier(inputs.ref_codes)
    now = with_lot_statistics(rows, k).select(*DAY, "seq", "is_late", "is_outlier")
    timely = with_first_flag(rows.where(~F.col("is_late")).drop("is_first"))
    before = with_lot_statistics(timely, k).select(*DAY, "seq", F.col("is_outlier").alias("was_outlier"))
    return now.join(before, [*DAY, "seq"], "left").groupBy("report_date", "ent_id").agg(
        F.count_if(~F.col("is_late")).alias("cycles_before"),
        F.count_if("is_late").alias("late_cycles"),
        F.count_if("was_outlier").alias("outliers_before"),
        F.count_if("is_outlier").alias("outliers_now"),
        F.count_if(F.col("is_outlier") != F.col("was_outlier")).alias("marks_changed"),
    )


def correction_requests(days: DataFrame) -> DataFrame:
    """One encoded request per tenant-day, for its registered recipients."""
    asked = days.select("report_date", "ent_id", F.lit(None).cast("string").alias("recv_email_addr"))
    return encode_requests(asked).select("report_date", "ent_id", "data")
