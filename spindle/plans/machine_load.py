"""What machines did at the same time or on the same program: hourly load and program comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.functions.durations import ms_to_seconds, round_half_away, wall_clock_seconds
from spindle.operators.cycles import distinct_cycles, matched_rows

#: Microseconds of an hour.
HOUR = 3_600_000_000
TASKS_PER_INPUT_PARTITION = 8


def _wall_clock_micros(name: str) -> Column:
    return (wall_clock_seconds(F.col(name)) * 1_000_000).cast("long")


def hourly_load(cycles: DataFrame, tenants: DataFrame, machines: DataFrame) -> DataFrame:
    """Running machines, their running time and the most at once, per tenant and clock hour.

    A machine runs while any of its cycles does, so overlapping and repeated cycles count
    once. Cycles are cut at full hours first; a tenant's hour is then a small group that one
    exchange brings together for both passes over it. Cycles without an end after their
    start are left out.
    """
    rows = matched_rows(cycles.where("end_ts > start_ts").select("ent_code", "mkey", "start_ts", "end_ts"), tenants, machines)
    spans = rows.select("ent_id", "mkey", _wall_clock_micros("start_ts").alias("s"), _wall_clock_micros("end_ts").alias("e"))
    hours = F.sequence(F.expr(f"s div {HOUR}"), F.expr(f"(e - 1) div {HOUR}"))
    # A task sorts its cycles twice, so their number per task mustn't grow with the log, and
    # rows are narrow: moments are whole numbers within their hour.
    tasks = TASKS_PER_INPUT_PARTITION * cycles.rdd.getNumPartitions()
    cut = spans.withColumn("hour", F.explode(hours)).select(
        "ent_id", "mkey", "hour", F.greatest(F.col("s") - F.col("hour") * HOUR, F.lit(0)).alias("s"),
        F.least(F.col("e") - F.col("hour") * HOUR, F.lit(HOUR)).alias("e"),
    ).repartition(tasks, "ent_id", "hour")

    # What a cycle adds to the time that the machine's earlier ones in the hour cover.
    earlier = Window.partitionBy("ent_id", "hour", "mkey").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    pieces = cut.withColumn("reach", F.max("e").over(earlier)).where("reach is null or e > reach").select(
        "ent_id", "hour", F.greatest("s", "reach").alias("s"), "e", F.when(F.col("reach").isNull(), 1).otherwise(0).alias("first")
    )
    # A piece adds its end less its start to the running time.
    turns = pieces.select("ent_id", "hour", F.inline(F.array(
        F.struct(F.col("s").alias("at"), F.lit(1).alias("step"), F.col("first").alias("first")),
        F.struct(F.col("e").alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("first")),
    )))
    # Stops come before starts of the same moment.
    so_far = Window.partitionBy("ent_id", "hour").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, 0)
    running_micros = F.sum(-F.col("step") * F.col("at")).cast("decimal(20,0)")
    load = turns.withColumn("running", F.sum("step").over(so_far)).groupBy("ent_id", "hour").agg(
        F.sum("first").alias("machines"),
        round_half_away(running_micros / 1_000_000).alias("running_s"),
        F.max("running").alias("peak_machines"),
    )
    hour_start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour").cast("int"))
    return load.select("ent_id", hour_start.alias("hour_start"), "machines", "running_s", "peak_machines")


def program_comparison(cycles: DataFrame, tenants: DataFrame, machines: DataFrame) -> DataFrame:
    """How a tenant's machines compare on the same program, and the time lost against the fastest.

    Medians are exact: each group keeps one count per distinct second, merged before and
    after the shuffle. Programs are equal only if their text is.
    """
    columns = ["seq", "ent_code", "mkey", "start_ts", "program", "active_ms"]
    rows = matched_rows(distinct_cycles(cycles.select(*columns)), tenants, machines)
    medians = rows.where("program is not null and active_ms is not null").groupBy("ent_id", "program", "mkey").agg(
        F.count("*").alias("cycle_count"), F.percentile(ms_to_seconds(F.col("active_ms")), F.lit(0.5)).alias("median_active_s")
    )
    rivals = Window.partitionBy("ent_id", "program")
    best = F.min("median_active_s").over(rivals)
    return medians.select(
        "ent_id", "program", "mkey", "cycle_count", "median_active_s", best.alias("best_median_s"),
        F.rank().over(rivals.orderBy("median_active_s")).alias("speed_rank"),
        (F.col("cycle_count") * (F.col("median_active_s") - best)).alias("excess_s"),
    )
