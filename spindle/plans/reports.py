"""Request handling for whole tables of requests and daily runs.

``tenant_report_status`` assesses every per-tenant request; ``daily_run_status``
fans each daily trigger out to every subscriber and assesses each pair the same
way. Only the tenant-days that are asked for are counted, so the work grows with
the requests, not with the whole history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.mail import attachment_name, mail_body, mail_subject, split_recipients, DEFAULT_GREETING
from spindle.operators.availability import detail_counts, report_availability
from spindle.operators.breaks import break_rows, break_schedule, break_sheet
from spindle.operators.codes import config_values
from spindle.operators.requests import classify, decode_requests, decode_runs, fan_out, with_request_date
from spindle.operators.summary import summary_report
from spindle.plans.detail import detail_report
from spindle.sources.tables import ReportTables

DAY = ["ent_id", "report_date"]
REQUEST_STATUS_COLUMNS = [
    "message_id",
    "ent_id",
    "report_date",
    "status",
    "code",
    "recipients",
    "summary_rows",
    "detail_rows",
    "break_rows",
]
RUN_STATUS_COLUMNS = [c for c in REQUEST_STATUS_COLUMNS if c != "recipients"]


@dataclass(frozen=True)
class ReportInputs:
    """The tables a report is built from.

    ``detail_rows`` may give the number of detail rows per tenant-day, as kept by
    :mod:`spindle.plans.running_counts`; requests are then judged without reading cycles.
    """

    cycles: DataFrame
    tenants: DataFrame
    machines: DataFrame
    worktimes: DataFrame
    ref_codes: DataFrame
    lot_reports: DataFrame
    detail_rows: DataFrame | None = None

    @classmethod
    def from_tables(cls, tables: ReportTables) -> "ReportInputs":
        return cls(
            tables.cycles, tables.tenants, tables.machines, tables.worktimes, tables.ref_codes, tables.lot_reports
        )


def asked_days(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("ent_id").isNotNull() & F.col("report_date").isNotNull()).select(*DAY).distinct()


def assess(requests: DataFrame, inputs: ReportInputs) -> DataFrame:
    """Status, code and, for ready requests, the row counts of the three sheets."""
    days = asked_days(requests)
    if inputs.detail_rows is None:
        detail = detail_counts(inputs.cycles, inputs.tenants, inputs.machines, days)
    else:
        detail = inputs.detail_rows.join(days, on=DAY, how="left_semi")
    availability = report_availability(inputs.lot_reports, detail, days)
    assessed = classify(requests, inputs.tenants, inputs.ref_codes, availability)
    breaks = break_rows(inputs.worktimes).groupBy("ent_id").agg(F.count(F.lit(1)).alias("_breaks"))
    assessed = assessed.join(breaks, on="ent_id", how="left")
    ready = F.col("status") == "ready"
    return (
        assessed.withColumn("summary_rows", F.when(ready, F.col("summary_rows")))
        .withColumn("detail_rows", F.when(ready, F.col("detail_rows")))
        .withColumn("break_rows", F.when(ready, F.coalesce(F.col("_breaks"), F.lit(0))))
        .drop("_breaks")
    )


def tenant_report_status(report_requests: DataFrame, inputs: ReportInputs) -> DataFrame:
    """One status row per distinct per-tenant request message."""
    requests = with_request_date(decode_requests(report_requests))
    return assess(requests, inputs).select(*REQUEST_STATUS_COLUMNS)


def daily_run_status(report_runs: DataFrame, inputs: ReportInputs, with_recipients: bool = False) -> DataFrame:
    """One row per (run message, subscriber), plus one row per undecodable run (code 400).

    Each pair is assessed as a request for the run's resolved date with the run's
    override address; ``with_recipients`` keeps the chosen recipient list.
    """
    columns = REQUEST_STATUS_COLUMNS if with_recipients else RUN_STATUS_COLUMNS
    decoded = decode_runs(report_runs)
    pairs = fan_out(decoded, inputs.ref_codes).withColumn("is_valid", F.lit(True))
    assessed = assess(pairs, inputs).select(*columns)
    bad = decoded.where(~F.col("is_valid")).select(
        "message_id",
        F.lit(None).cast("bigint").alias("ent_id"),
        F.lit(None).cast("date").alias("report_date"),
        F.lit("bad_request").alias("status"),
        F.lit(400).alias("code"),
        *([F.lit(None).cast("string").alias("recipients")] if with_recipients else []),
        F.lit(None).cast("bigint").alias("summary_rows"),
        F.lit(None).cast("bigint").alias("detail_rows"),
        F.lit(None).cast("bigint").alias("break_rows"),
    )
    return assessed.unionByName(bad)


def ready_rows(status: DataFrame) -> DataFrame:
    return status.where(F.col("status") == "ready")


def report_sheets(days: DataFrame, inputs: ReportInputs) -> dict[str, DataFrame]:
    """The summary, detail and breaks sheets of the given tenant-days."""
    days = days.select(*DAY).distinct()
    lots = inputs.lot_reports.join(days, on=DAY, how="left_semi")
    return {
        "summary": summary_report(lots),
        "detail": detail_report(inputs.cycles, inputs.tenants, inputs.machines, inputs.ref_codes, days=days),
        "breaks": break_sheet(break_schedule(inputs.worktimes, inputs.tenants), days),
    }


def mail_outbox(
    ready: DataFrame, tenants: DataFrame, ref_codes: DataFrame, greeting: str = DEFAULT_GREETING
) -> DataFrame:
    """One outbox row per ready request: recipients, subject, body and attachment name."""
    _, footer = config_values(ref_codes)
    names = tenants.select("ent_id", "ent_name")
    rows = ready.join(names, on="ent_id", how="left")
    file_name = attachment_name(F.col("ent_name"), F.col("report_date"))
    return rows.select(
        "message_id",
        "ent_id",
        "report_date",
        split_recipients(F.col("recipients")).alias("recipients"),
        mail_subject(F.col("ent_name"), F.col("report_date")).alias("subject"),
        file_name.alias("file_name"),
        mail_body(file_name, F.lit(footer), greeting).alias("body"),
        file_name.alias("attachment"),
    )
