"""Report row order, lot bands and row stripes.

Detail rows of a tenant-day are listed by numeric machine number, machine label
and start time (``seq`` breaks ties); the stored summary by machine number as
stored, machine name and work start. Row numbers, lot runs and stripes are
computed with :func:`spindle.operators.numbering.number_rows`, which never puts a
whole tenant-day into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.operators.cycles import DAY
from spindle.operators.numbering import number_rows

DETAIL_ORDER = ["machine_no", "mid", "start_ts", "seq"]
SUMMARY_ORDER = ["machine_no", "machine_name", "work_start", "mkey", "lot"]


def detail_slices() -> list:
    """Slices of a tenant-day: one machine number and label during one clock hour of start."""
    return [F.col("machine_no"), F.col("mid"), F.date_trunc("hour", F.col("start_ts"))]


def summary_slices() -> list:
    """Slices of a summary tenant-day: one machine number and name during one clock hour.

    Work may start after midnight of the report day (night shifts), so the slice
    is the truncated timestamp, not the hour of the day.
    """
    return [F.col("machine_no"), F.col("machine_name"), F.date_trunc("hour", F.col("work_start"))]


def with_detail_order(
    rows: DataFrame, drop_repeats: bool = True, facts: Sequence[tuple[str, DataFrame]] = ()
) -> DataFrame:
    """``row_no``, ``lot_run``, ``lot_band`` and ``is_striped`` for detail rows.

    ``lot_run`` grows on every row whose lot differs from the previous row's
    (two NULL lots are equal; machine boundaries do not matter) and ``lot_band``
    alternates with it. With ``drop_repeats`` the repeated log rows of one cycle
    are dropped inside the same exchange. ``facts`` are tables by tenant-day and a key
    column whose values the rows get on the way.
    """
    numbered = number_rows(
        rows,
        by=DAY,
        order=DETAIL_ORDER,
        slices=detail_slices(),
        run_of="lot",
        run_col="lot_run",
        drop_ties=drop_repeats,
        facts=facts,
    )
    return numbered.withColumn("lot_band", F.col("lot_run") % 2).withColumn(
        "is_striped", F.col("row_no") % 2 == 1
    )


def with_summary_order(summary: DataFrame) -> DataFrame:
    """``row_no`` of summary rows within each tenant-day."""
    return number_rows(summary, by=DAY, order=SUMMARY_ORDER, slices=summary_slices())
