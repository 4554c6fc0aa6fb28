"""Joins of a large table with a derived table of checked size.

Per-group results (first cycles per machine-day, statistics per lot-day, slice
offsets) are joined back to the rows they summarise. Their size grows with the
number of groups, not with the rows, and is not bounded in advance, so they are
never broadcast on trust:

* With adaptive execution on (the recommended setting), the derived table is a
  shallow shuffle stage that finishes before the deep stages of the rows it
  joins. Spark measures its real size and turns the join into a broadcast when
  it is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``, before the large
  side's exchange runs; above the threshold the join stays a shuffle join with
  skew splitting.
* Where Spark can't estimate the derived table from its plan, it is written first; the
  written table's size then decides between a broadcast and a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from spindle.session import new_work_dir


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table below the checkpoint folder and return a DataFrame reading it.

    A written table (rather than ``DataFrame.checkpoint``) gives a fresh relation,
    so the result can be joined back into plans that still contain its lineage.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "derived")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_derived(
    big: DataFrame,
    derived: DataFrame,
    on: Sequence[str] | Column | list[Column],
    how: str = "inner",
    materialised: bool = False,
) -> DataFrame:
    """Join ``big`` with a derived per-group table.

    ``materialised`` writes the derived table first, so that Spark knows its size; use it
    for aggregates whose size it can't estimate, such as exact percentiles. Spark then
    broadcasts the table or shuffles both sides by its own threshold.
    """
    return big.join(materialise(derived) if materialised else derived, on=on, how=how)
