"""Repairs of reports: lots that the stored summary lacks, and cycles with a misspelt tenant code."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.operators.cycles import DAY, unmatched_cycles
from spindle.operators.joins import materialise
from spindle.operators.ordering import with_summary_order
from spindle.operators.summary import GROUP, SUMMARY_COLUMNS, derived_groups
from spindle.plans.detail import detail_report, flagged_rows
from spindle.plans.reports import ReportInputs


def completed_summary(inputs: ReportInputs) -> DataFrame:
    """The stored summary plus the lots that only the cycle log has, derived from it.

    ``source`` tells stored from derived rows. Stored figures stay as they are. Cycles
    without a lot add no row, since a stored row always names its lot.
    """
    derived = derived_groups(flagged_rows(inputs.cycles, inputs.tenants, inputs.machines), inputs.worktimes)
    missing = derived.where(F.col("lot").isNotNull()).join(inputs.lot_reports.select(*GROUP), GROUP, "left_anti")
    rows = inputs.lot_reports.select(*SUMMARY_COLUMNS, F.lit("stored").alias("source")).unionByName(
        missing.select(*SUMMARY_COLUMNS, F.lit("derived").alias("source"))
    )
    keys = ["report_date", "ent_id", "mkey", "lot"]
    return with_summary_order(rows).select(*keys, "source", *[c for c in SUMMARY_COLUMNS if c not in keys], "row_no")


def held_back_days(completed: DataFrame) -> DataFrame:
    """Tenant-days that had no stored summary, so that no report could be sent."""
    return completed.groupBy(*DAY).agg(F.every(F.col("source") == "derived").alias("held_back")).where("held_back").select(*DAY)


def plain_code(code: Column) -> Column:
    """A tenant code without the case of A-Z and without spaces at its end."""
    return F.translate(F.rtrim(code), ascii_lowercase, ascii_uppercase)


def judged_quarantine(cycles: DataFrame, tenants: DataFrame, machines: DataFrame) -> DataFrame:
    """Every cycle that reaches no report, with what became of it and, if recovered, its tenant."""
    meant = tenants.groupBy(plain_code(F.col("ent_code")).alias("code")).agg(
        F.count("*").alias("tenants"), F.min("ent_id").alias("ent_id"), F.min("ent_code").alias("exact_code")
    )
    known = machines.select("mkey", F.lit(True).alias("has_machine")).distinct()
    lost = unmatched_cycles(cycles, tenants, machines)
    rows = lost.join(meant, plain_code(F.col("ent_code")) == F.col("code"), "left").join(known, "mkey", "left")
    outcome = (
        F.when(F.col("tenants").isNull(), "unknown_tenant")
        .when((F.col("tenants") > 1) & (F.col("reason") == "unknown_tenant"), "ambiguous_tenant")
        .when(F.col("has_machine").isNull(), "unregistered_machine")
        .otherwise("recovered")
    )
    recovered = F.col("outcome") == "recovered"
    return rows.withColumn("outcome", outcome).select(
        "seq", F.col("ent_code"), "mkey", "start_ts", "reason", "outcome",
        F.when(recovered, F.col("ent_id")).alias("ent_id"),
        F.when(recovered, F.to_date("start_ts")).alias("report_date"),
        F.when(recovered, F.col("exact_code")).alias("exact_code"),
    )


def with_exact_codes(cycles: DataFrame, judged: DataFrame) -> DataFrame:
    """The cycle log with recovered cycles under their tenant's exact code."""
    found = judged.where("outcome = 'recovered'").select("seq", "exact_code")
    code = F.coalesce("exact_code", "ent_code").alias("ent_code")
    return cycles.join(found, "seq", "left").select(*[code if c == "ent_code" else c for c in cycles.columns])


def replay_quarantine(inputs: ReportInputs) -> tuple[DataFrame, DataFrame]:
    """The judged quarantine, and the whole detail report of each tenant-day that gains cycles."""
    judged = materialise(judged_quarantine(inputs.cycles, inputs.tenants, inputs.machines))
    days = judged.where("outcome = 'recovered'").select(*DAY).distinct()
    repaired = with_exact_codes(inputs.cycles, judged)
    return judged, detail_report(repaired, inputs.tenants, inputs.machines, inputs.ref_codes, days=days)
