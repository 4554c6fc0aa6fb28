"""Counts of the cycle log that grow batch by batch, so that late cycles need no second look at their day.

Two small tables are kept. ``values`` counts the cycles of each tenant-day by lot and
changeover; ``firsts`` holds each machine's first logged cycle of the day. Batches only add to
them: counts are summed and the lowest sequence number wins, so the order in which batches
arrive doesn't matter. Taking the first cycles out of the counts leaves exactly the sample of
every lot, whose statistics and fence follow without rounding.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.functions.durations import ms_to_seconds
from spindle.operators.cycles import DAY, distinct_cycles, matched_rows
from spindle.operators.lot_stats import LOT, QUANTILES
from spindle.streaming.common import read_if_present, write_batch

_SCHEMAS = {
    "values": "ent_id bigint, report_date date, lot bigint, idle_s bigint, n bigint",
    "firsts": "ent_id bigint, report_date date, mkey bigint, first struct<seq:bigint,lot:bigint,idle_s:bigint>",
}


@dataclass(frozen=True)
class RunningCounts:
    """The kept tables under one folder."""

    spark: SparkSession
    root: str

    def add(self, batch_id: int, cycles: DataFrame, tenants: DataFrame, machines: DataFrame) -> None:
        """Add a batch of cycles that no other batch holds; adding it again replaces its earlier attempt."""
        columns = ["seq", "ent_code", "mkey", "lot", "start_ts", "idle_ms"]
        rows = matched_rows(distinct_cycles(cycles.select(*columns)), tenants, machines)
        rows = rows.withColumn("idle_s", ms_to_seconds(F.col("idle_ms")))
        write_batch(rows.groupBy(*LOT, "idle_s").agg(F.count("*").alias("n")), f"{self.root}/values", batch_id)
        first = F.min(F.struct("seq", "lot", "idle_s")).alias("first")
        write_batch(rows.groupBy(*DAY, "mkey").agg(first), f"{self.root}/firsts", batch_id)

    def _read(self, name: str) -> DataFrame:
        schema = T.StructType.fromDDL(_SCHEMAS[name])
        table = read_if_present(self.spark, f"{self.root}/{name}", schema)
        return self.spark.createDataFrame([], schema) if table is None else table.select(*schema.fieldNames())

    def detail_counts(self) -> DataFrame:
        """Detail rows per tenant-day."""
        return self._read("values").groupBy(*DAY).agg(F.sum("n").alias("detail_rows"))

    def lot_statistics(self) -> DataFrame:
        """Size, mean, sample deviation and exact quantiles of every lot's changeovers, first cycles excluded."""
        firsts = self._read("firsts").groupBy(*DAY, "mkey").agg(F.min("first").alias("first"))
        taken_out = firsts.select(*DAY, "first.lot", "first.idle_s", F.lit(-1).cast("bigint").alias("n"))
        counts = self._read("values").union(taken_out).where("lot is not null and idle_s is not null")
        counts = counts.groupBy(*LOT, "idle_s").agg(F.sum("n").alias("n")).where("n > 0")

        # Sums of whole numbers, so the order of the batches can't show in the deviation.
        size, value = F.col("n").cast("decimal(12,0)"), F.col("idle_s").cast("decimal(12,0)")
        stats = counts.groupBy(*LOT).agg(
            F.sum("n").alias("n_values"), F.sum(size * value).alias("_sum"), F.sum(size * value * value).alias("_squares"),
            F.percentile("idle_s", F.array(*map(F.lit, QUANTILES)), F.col("n")).alias("_q"),
        )
        n, total, squares = F.col("n_values"), F.col("_sum").cast("double"), F.col("_squares").cast("double")
        names = ["idle_min", "idle_q1", "idle_q2", "idle_q3", "idle_max"]
        return stats.select(
            *LOT, "n_values", (total / n).alias("idle_mean"), F.col("_q")[2].alias("idle_median"),
            F.when(n > 1, F.sqrt(F.greatest(squares - total * total / n, F.lit(0.0)) / (n - 1))).alias("idle_std"),
            *[F.col("_q")[i].alias(name) for i, name in enumerate(names)],
        )
