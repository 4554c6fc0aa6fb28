"""Physical plans: no Python in the hot path, pruned scans, one wide exchange for the detail sheet."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from spindle.plans.detail import cycle_detail, detail_report
from spindle.sources.tables import ReportTables
from tests.conftest import data_dir


def plan_text(df) -> str:
    """The executed plan; for adaptive plans only the final part."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]

def test_whole_rows_are_exchanged_once(spark):
    """Joins with tables too large to broadcast must not deal out the sheet's rows again."""
    tables = ReportTables(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dimensions = [F.broadcast(t) for t in (tables.tenants, tables.machines)]
        for sheet in (detail_report(tables.cycles, *dimensions, k=1.5), cycle_detail(tables.cycles, *dimensions)):
            plan = sheet._jdf.queryExecution().explainString(
                spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
            )
            exchanges = [node for node in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", node.strip())]
            assert len([node for node in exchanges if "plan_qty" in node]) == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
