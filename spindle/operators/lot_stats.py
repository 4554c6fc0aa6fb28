"""Per-lot changeover statistics and the upper-fence outlier rule.

The sample of a row is the changeover seconds (``idle_s``) of all rows with the
same tenant-day and lot that are not a machine's first cycle and have a lot and
a changeover. Machines sharing a lot are pooled. First cycles and rows without a
lot keep their place in the report but receive no statistics.

Statistics are grouped aggregates joined back to the rows, not windows: Spark
combines them map-side (the exact percentile keeps one count per distinct value),
so a lot of any size moves as a small buffer instead of as all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.operators.cycles import DAY
from spindle.operators.joins import join_derived

LOT = [*DAY, "lot"]
QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
STAT_COLUMNS = [
    "idle_mean",
    "idle_median",
    "idle_std",
    "idle_min",
    "idle_q1",
    "idle_q2",
    "idle_q3",
    "idle_max",
    "idle_iqr",
    "idle_fence",
]


def sample_rows(rows: DataFrame) -> DataFrame:
    """The rows that feed statistics: not first, with a lot and a changeover."""
    return rows.where(~F.col("is_first") & F.col("lot").isNotNull() & F.col("idle_s").isNotNull())


def lot_statistics(rows: DataFrame) -> DataFrame:
    """One row per lot sample: size, mean, sample deviation and exact quantiles.

    Quantiles interpolate linearly between order statistics (1, 2, 3, 4 give
    q1 = 1.75); the deviation divides by n - 1 and is NULL below two values.
    """
    q = F.percentile(F.col("idle_s"), F.array(*[F.lit(p) for p in QUANTILES]))
    stats = sample_rows(rows).groupBy(*LOT).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.avg("idle_s").alias("idle_mean"),
        F.stddev_samp("idle_s").alias("idle_std"),
        q.alias("_q"),
    )
    names = ["idle_min", "idle_q1", "idle_q2", "idle_q3", "idle_max"]
    return stats.select(
        *LOT,
        "n_values",
        "idle_mean",
        F.col("_q")[2].alias("idle_median"),
        "idle_std",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(names)],
    )


def with_lot_statistics(rows: DataFrame, k: Column) -> DataFrame:
    """Rows with their lot's statistics, fence and outlier mark (see :func:`with_lot_marks`)."""
    stats = lot_statistics(rows).drop("n_values")
    return with_lot_marks(join_derived(rows, stats, on=LOT, how="left", materialised=True).select(
        *rows.columns, *[c for c in stats.columns if c not in LOT]
    ), k)


def with_lot_marks(rows: DataFrame, k: Column) -> DataFrame:
    """Interquartile range, upper fence and outlier mark of rows that carry their lot's statistics.

    ``k`` is the fence multiplier; ``idle_fence = q3 + k * (q3 - q1)``. A row is an
    outlier when ``idle_s`` is strictly above a fence that is above 0; the mark is
    never NULL. First rows and rows without a lot get NULL statistics.
    """
    eligible = ~F.col("is_first") & F.col("lot").isNotNull()
    given = [c for c in STAT_COLUMNS if c not in ("idle_iqr", "idle_fence")]
    out = rows.withColumns({c: F.when(eligible, F.col(c)) for c in given})
    out = out.withColumn("idle_iqr", F.col("idle_q3") - F.col("idle_q1"))
    out = out.withColumn("idle_fence", F.col("idle_q3") + k * F.col("idle_iqr"))
    outlier = (F.col("idle_s") > F.col("idle_fence")) & (F.col("idle_fence") > 0)
    return out.withColumn("is_outlier", F.coalesce(outlier, F.lit(False)))


def with_lot_value(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Rows with a single aggregate of their lot's sample as ``name``; nothing else is computed."""
    stats = sample_rows(rows).groupBy(*LOT).agg(value.alias(name))
    joined = join_derived(rows, stats, on=LOT, how="left")
    return joined.withColumn(name, F.when(~F.col("is_first"), F.col(name)))


def approximate_quartiles(rows: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of each lot sample with a rank error of ``1 / accuracy``.

    For lots too large for exact quantiles: each group keeps a bounded sketch, and
    every returned quartile is a value of the sample.
    """
    q = F.percentile_approx(F.col("idle_s"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    stats = sample_rows(rows).groupBy(*LOT).agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return stats.select(
        *LOT,
        "n_values",
        F.col("_q")[0].cast("double").alias("approx_q1"),
        F.col("_q")[1].cast("double").alias("approx_q2"),
        F.col("_q")[2].cast("double").alias("approx_q3"),
    )


def approximate_outliers(rows: DataFrame, k: Column, accuracy: int = 1000) -> DataFrame:
    """Sample rows above an upper fence built from approximate quartiles."""
    quartiles = approximate_quartiles(rows, accuracy)
    fence = F.col("approx_q3") + k * (F.col("approx_q3") - F.col("approx_q1"))
    return (
        sample_rows(rows)
        .join(quartiles, on=LOT, how="inner")
        .withColumn("approx_fence", fence)
        .where((F.col("idle_s") > F.col("approx_fence")) & (F.col("approx_fence") > 0))
    )
