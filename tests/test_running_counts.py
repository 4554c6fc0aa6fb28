"""Kept counts give the exact statistics whatever the order of the batches, and judge requests without cycles."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from spindle.operators.availability import detail_counts
from spindle.operators.lot_stats import lot_statistics
from spindle.plans.detail import flagged_rows
from spindle.plans.reports import ReportInputs, tenant_report_status
from spindle.plans.running_counts import RunningCounts
from spindle.sources.tables import ReportTables
from tests.compare import normalise, spark_rows
from tests.conftest import data_dir


def test_batches_in_any_order(spark, scratch_dir):
    t = ReportTables(spark, data_dir("odd"))
    counts = RunningCounts(spark, scratch_dir)
    assert counts.lot_statistics().count() == counts.detail_counts().count() == 0
    # Later positions first, so first cycles of a machine's day change; one batch is added twice.
    for number in (3, 1, 0, 2, 1):
        counts.add(number, t.cycles.where(F.pmod(F.col("seq"), F.lit(4)) == number), t.tenants, t.machines)
    want = lot_statistics(flagged_rows(t.cycles, t.tenants, t.machines))
    assert normalise(spark_rows(counts.lot_statistics().select(*want.columns))) == normalise(spark_rows(want))
    rows = detail_counts(t.cycles, t.tenants, t.machines)
    assert normalise(spark_rows(counts.detail_counts().select(*rows.columns))) == normalise(spark_rows(rows))

    inputs = replace(ReportInputs.from_tables(t), detail_rows=counts.detail_counts())
    plan = tenant_report_status(t.report_requests, inputs)._jdf.queryExecution().optimizedPlan().toString()
    assert "idle_ms" not in plan and "start_ts" not in plan
