"""Exact report row numbers without sending a whole group to one task.

A report numbers its rows within a group (a tenant-day, a tenant) in a fixed
order, and bands consecutive rows of equal value (lot runs). A plain
``row_number()`` window puts each group into a single task, so one hot tenant-day
would be processed by one core. Here a group is cut into *slices*: coarse keys
that never decrease along the order (for detail rows: machine number, machine
label and hour of start). Then:

1. One hash exchange on ``(group, slice)``; a window numbers rows inside each slice.
2. One row per ``(group, slice)`` with its row count and run counts gives
   offsets through a running sum over the slices of a group.
3. Offsets are joined back on ``(group, slice)``. The slice table is
   materialised and broadcast when its size allows; otherwise the big side is
   already partitioned on those keys and only the slice table moves.

Tables with one row per group and key (a lot's statistics, a machine's first cycle) can ride
on the slice table (``facts``): a slice holds few keys, so looking them up once per slice
spares a join that would exchange all rows once more.

Slices are plain functions of each row, so every branch of a plan assigns the
same slice to a row and recomputation after a lost executor is exact. Repeated
rows can be dropped on the way (``drop_ties``): rows that tie on every order key
are copies, sit next to each other in the slice's sort, and are skipped by the
same window pass, without a shuffle or sort of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.operators.joins import join_derived

_LOCAL_ROW = "_local_row"
_LOCAL_RUN = "_local_run"


def _asc(names: Sequence[str]) -> list[Column]:
    return [F.col(name).asc_nulls_first() for name in names]


def _filler(dtype: T.DataType) -> Column:
    """A non-NULL stand-in value of ``dtype`` for NULL slice keys."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.lit("1970-01-01 00:00:00").cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    slices: Sequence[Column] = (),
    *,
    row_col: str = "row_no",
    run_of: str | None = None,
    run_col: str = "run_no",
    drop_ties: bool = False,
    facts: Sequence[tuple[str, DataFrame]] = (),
) -> DataFrame:
    """Add ``row_col``: 1, 2, ... within each ``by`` group, ascending on ``order`` (NULLs first).

    ``by`` columns must not be NULL. ``order`` should make the order total within a
    group; rows tying on every order key are numbered consecutively in some order.
    ``slices`` are coarse expressions that never decrease along ``order`` within a
    group (NULL sorts first); rows of one group and slice are numbered together.
    With ``run_of``, ``run_col`` numbers maximal runs of equal ``run_of`` values
    (NULLs equal to each other) in that order, starting at 1. With ``drop_ties``,
    rows tying with the previous row on every order key are taken as copies and
    dropped. Each of ``facts`` names a key column and a table with at most one row per group
    and key; its other columns are added to the rows, NULL where it has no match.
    """
    # Each slice expression becomes a non-NULL pair (present?, value) that sorts like it.
    with_keys = df
    slice_cols: list[str] = []
    for i, expr in enumerate(slices):
        raw = f"_slice{i}"
        with_keys = with_keys.withColumn(raw, expr)
        dtype = with_keys.schema[raw].dataType
        with_keys = with_keys.withColumn(f"_slice{i}_set", F.col(raw).isNotNull()).withColumn(
            raw, F.coalesce(F.col(raw), _filler(dtype))
        )
        slice_cols += [f"_slice{i}_set", raw]
    part_keys = [*by, *slice_cols]

    if not part_keys:
        raise ValueError("give group columns or slices")
    parted = with_keys.repartition(*part_keys)

    in_slice = Window.partitionBy(*part_keys).orderBy(*_asc(order))
    running = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if drop_ties:
        has_previous = F.lag(F.lit(1)).over(in_slice).isNotNull()
        repeat = has_previous
        for name in order:
            repeat = repeat & F.col(name).eqNullSafe(F.lag(name).over(in_slice))
        kept = F.when(repeat, F.lit(0)).otherwise(F.lit(1))
        local = parted.withColumn("_repeat", repeat).withColumn(_LOCAL_ROW, F.sum(kept).over(running))
    else:
        local = parted.withColumn(_LOCAL_ROW, F.row_number().over(in_slice))
    slice_aggs = [F.count(F.lit(1)).alias("_rows")]
    if run_of is not None:
        # Copies carry the value of the row they repeat, so they never start a run.
        step = F.when(F.col(_LOCAL_ROW) == 1, F.lit(0)).when(
            ~F.col(run_of).eqNullSafe(F.lag(run_of).over(in_slice)), F.lit(1)
        ).otherwise(F.lit(0))
        local = local.withColumn(_LOCAL_RUN, 1 + F.sum(step).over(running))
        slice_aggs += [
            F.max(_LOCAL_RUN).alias("_runs"),
            F.min_by(run_of, _LOCAL_ROW).alias("_first_value"),
            F.max_by(run_of, _LOCAL_ROW).alias("_last_value"),
        ]
    fact_key = F.struct(*[F.col(key) for key, _ in facts])
    if facts:
        slice_aggs.append(F.collect_set(fact_key).alias("_keys"))
    if drop_ties:
        local = local.where(~F.col("_repeat")).drop("_repeat")

    # One row per (group, slice): small next to the rows themselves.
    slice_table = local.groupBy(*part_keys).agg(*slice_aggs)
    fact_cols = [c for key, table in facts for c in table.columns if c not in (*by, key)]
    if facts:
        slice_table = _with_facts(slice_table, by, part_keys, facts, fact_cols)
    along = Window.partitionBy(*by).orderBy(*[F.col(c).asc() for c in slice_cols])
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_table.withColumn("_row_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    offset_cols = ["_row_offset"]
    if run_of is not None:
        has_previous = F.lag("_rows").over(along).isNotNull()
        continues = has_previous & F.col("_first_value").eqNullSafe(F.lag("_last_value").over(along))
        offsets = offsets.withColumn("_joins_previous", F.when(continues, 1).otherwise(0))
        offsets = offsets.withColumn(
            "_run_offset",
            F.coalesce(F.sum("_runs").over(before), F.lit(0))
            - F.sum("_joins_previous").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        offset_cols.append("_run_offset")
    if facts:
        offset_cols.append("_facts")
    offsets = offsets.select(*part_keys, *offset_cols)

    out = join_derived(local, offsets, on=part_keys, how="inner")
    out = out.withColumn(row_col, (F.col("_row_offset") + F.col(_LOCAL_ROW)).cast("int"))
    if run_of is not None:
        out = out.withColumn(run_col, (F.col("_run_offset") + F.col(_LOCAL_RUN)).cast("int"))
    if facts:
        out = out.withColumn("_fact", F.element_at("_facts", fact_key)).select(
            "*", *[F.col("_fact")[c].alias(c) for c in fact_cols]
        ).drop("_fact")
    return out.drop(*slice_cols, *offset_cols, _LOCAL_ROW, _LOCAL_RUN)


def _with_facts(
    slice_table: DataFrame, by: Sequence[str], part_keys: list[str], facts: Sequence[tuple[str, DataFrame]], fact_cols: list[str]
) -> DataFrame:
    """The slice table with ``_facts``: a map from the keys that occur in a slice to their facts."""
    keys = [key for key, _ in facts]
    kept = [c for c in slice_table.columns if c not in (*part_keys, "_keys")]
    found = slice_table.select(*part_keys, F.struct(*kept).alias("_slice"), F.inline("_keys").alias(*keys))
    for key, table in facts:
        found = found.join(table, [*by, key], "left")
    entry = F.struct(F.struct(*keys), F.struct(*fact_cols))
    return found.groupBy(*part_keys).agg(
        F.first("_slice").alias("_slice"), F.map_from_entries(F.collect_list(entry)).alias("_facts")
    ).select(*part_keys, "_slice.*", "_facts")
