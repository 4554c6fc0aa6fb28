"""One tenant's report for one day, read from that day's part of the cycle table.

The sheets are written as their reader sees them: under the labels below and without the
columns that the reader's sheets hide.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.durations import seconds_to_hms
from spindle.operators.cycles import tenant_semi_join
from spindle.operators.joins import materialise
from spindle.plans.reports import ReportInputs, report_sheets

#: Columns of each sheet that its reader sees, in order, with the labels of the daily report.
LABELS = {
    "summary": {
        "report_date": "report_date", "ent_name": "집계 대상 업체", "machine_no": "machine_no", "machine_name": "machine_name",
        "program": "program", "part_count": "가공개수", "work_start": "조업 시작", "work_end": "조업 종료",
        "break_s": "조업중 총 휴게시간", "net_work_s": "실 조업시간", "load_s": "실 부하시간", "machining_s": "실 가공시간",
        "down_vs_work_s": "실 조업 대비 비가동시간", "down_vs_load_s": "실 부하 대비 비가동시간",
        "util_vs_work": "실 조업시간 대비 가동율", "util_vs_load": "실 부하시간 대비 가동율", "avg_period_s": "평균 가공시간",
        "avg_active_s": "평균 실가공시간", "avg_idle_s": "평균 준비교체시간", "avg_wait_s": "평균 가공중 대기시간",
        "real_cycle_s": "실 Cycle Time",
    },
    "detail": {
        "report_date": "report_date", "ent_name": "ent_name", "machine_no": "machine_no", "mid": "mid", "program": "program",
        "plan_qty": "plan", "part_no": "count", "start_ts": "start", "end_ts": "end", "period_s": "가공시간",
        "active_s": "실가공시간", "idle_hms": "준비교체시간", "wait_s": "가공중대기시간", "cycle_s": "CT",
    },
    "breaks": {"ent_name": "ent_name", "start_sec": "start_time", "end_sec": "end_time"},
}
#: Columns of the detail and breaks sheets that hold seconds and are shown as a duration.
SHOWN_AS_DURATION = {"period_s", "active_s", "wait_s", "cycle_s", "start_sec", "end_sec"}

LINE_SCHEMA = (
    "report_date date, ent_id bigint, sheet string, row_no int, mkey bigint, lot bigint, machine_no decimal(10,0), machine_name string, "
    "program string, start_ts timestamp_ntz, end_ts timestamp_ntz, util_vs_work double, idle_s bigint, idle_fence double, is_outlier boolean, "
    "start_sec int, end_sec int"
)
#: Where a line takes a column from, if the sheet names it differently.
_RENAMED = {"summary": {"start_ts": "work_start", "end_ts": "work_end"}, "detail": {"machine_name": "mid"}, "breaks": {}}


def labelled(sheet: str, rows: DataFrame) -> DataFrame:
    """A sheet as its reader sees it, in row order within each written part."""
    columns = [
        (seconds_to_hms(F.col(c)) if c in SHOWN_AS_DURATION else F.col(c)).alias(label) for c, label in LABELS[sheet].items()
    ]
    return rows.sortWithinPartitions("row_no").select(*columns)


def _lines(spark: SparkSession, sheet: str, rows: DataFrame) -> DataFrame:
    columns = []
    for field in spark.createDataFrame([], LINE_SCHEMA).schema.fields:
        source = _RENAMED[sheet].get(field.name, field.name)
        value = F.lit(sheet) if field.name == "sheet" else F.col(source) if source in rows.columns else F.lit(None)
        columns.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*columns)


def single_report(spark: SparkSession, inputs: ReportInputs, ent_id: int, day: date, out: str) -> DataFrame:
    """Write the three sheets of one tenant-day below ``out``; returns their lines in one table.

    ``inputs.cycles`` should be a table with one folder per day, of which only this day's is
    read. Without a summary or without cycles there is no report: nothing is written, and the
    result is empty.
    """
    days = spark.createDataFrame([(ent_id, day)], "ent_id bigint, report_date date")
    own = replace(inputs, cycles=tenant_semi_join(inputs.cycles, inputs.tenants, ent_id))
    sheets = {name: materialise(rows) for name, rows in report_sheets(days, own).items()}
    if sheets["summary"].isEmpty() or sheets["detail"].isEmpty():
        return spark.createDataFrame([], LINE_SCHEMA)
    lines = None
    for name, rows in sheets.items():
        labelled(name, rows).write.parquet(f"{out}/{name}")
        part = _lines(spark, name, rows)
        lines = part if lines is None else lines.union(part)
    return lines
