"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source is to supply a target number of words. While a target exceeds what the
source holds, the source is taken whole, once per complete epoch; the rest is drawn
without replacement: every document gets the key ``-ln(u) / quality`` with a uniform
``u`` hashed from its id, and documents are taken in key order until the words meet
the target. Better documents thus come earlier, and reruns draw the same ones.

A source's running total is never computed in one task: keys are cut into slices, the
slices' totals are summed first, and each slice then counts on from its offset. The cuts
follow the distribution of the source's keys, which its qualities give, so that slices
hold about equally many documents however many of them are poor.

Defined results: a null or empty text has size 0; null is a source of its own, the
last one; rows with equal ids share one key; a null id gets a fixed key; an empty
table gives an empty result; a null or non-positive quality counts as the least one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.operators.joins import materialise

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights given to the sources in turn, in code-point order of their names.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words the mix takes, as a share of all words there are.
SHARE = 1.5
#: No source, and so no document, is taken more often than this.
MOST_EPOCHS = 2.0
#: Documents of a source that one slice holds on average.
SLICE_ROWS = 5_000
LEAST_QUALITY = 1e-6
#: Qualities whose logarithms times this round to one number count as equal when slices are cut.
QUALITY_STEPS = 8


def source_targets(totals: DataFrame) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Targets are in proportion to the weights, and capped at ``MOST_EPOCHS`` times the
    source; what a cap leaves over is shared among the others by weight. In order of
    cap per weight the capped sources come first, so running sums find the level.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    order = (F.row_number().over(named) - 1) % len(WEIGHTS)
    weighted = totals.select(
        "*",
        F.element_at(F.array(*map(F.lit, WEIGHTS)), (order + 1).cast("int")).alias("weight"),
        (F.col("source_size") * MOST_EPOCHS).alias("cap"),
    )
    every = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    capped, used = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("cap", "weight"))
    level = (F.sum("source_size").over(every) * SHARE - capped) / (F.sum("weight").over(every) - used)
    leveled = weighted.withColumn("level", level)
    free = F.when(F.col("cap") / F.col("weight") > F.col("level"), F.col("level"))
    shared = F.coalesce(F.max(free).over(every) * F.col("weight"), F.col("cap"))
    return leveled.select(*totals.columns, F.least("cap", shared).alias("target"))


def _key_share(key: Column, levels: Column) -> Column:
    """The expected share of a source's keys below this one; ``levels`` lists its qualities with their numbers of documents."""
    below = F.aggregate(levels, F.lit(0.0), lambda total, x: total + x["n"] * (1 - F.exp(-key * F.exp(x["level"] / QUALITY_STEPS))))
    return below / F.aggregate(levels, F.lit(0.0), lambda total, x: total + x["n"])


def plan_mix(
    spark: SparkSession,
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    quality_col: str | None = None,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    One row per input row: the id, ``size`` in words, ``source_size``, the source's
    ``target``, ``copies`` (0 to ``MOST_EPOCHS``) and ``taken``, the words of all
    copies. Documents are taken whole, and the one in which the target is met is taken
    if that ends nearer to the target; then one more document is added or left out, the
    one that closes most of the gap. Sizes are counted once and written to the checkpoint
    folder while the plan is built.
    """
    quality = F.col(quality_col).cast("double") if quality_col else F.lit(1.0)
    quality = F.greatest(F.coalesce(quality, F.lit(LEAST_QUALITY)), F.lit(LEAST_QUALITY))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col).cast("string")), 11) + 0.5) / float(1 << 53)
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (-F.log(uniform)).alias("drawn"),
        quality.alias("quality"),
    ).select("id", "source", "size", (F.col("drawn") / F.col("quality")).alias("key"), F.round(F.log("quality") * QUALITY_STEPS).cast("int").alias("level"))
    sized = materialise(sized)

    by_level = sized.groupBy("source", "level").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    levels = F.sort_array(F.collect_list(F.struct("level", "n")))
    sources = source_targets(by_level.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum("n").alias("docs"), levels.alias("levels")))
    sources = sources.withColumnRenamed("source", "of")
    slices = F.ceil(F.col("docs") / SLICE_ROWS)
    rows = sized.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "slice", F.floor(slices * _key_share(F.col("key"), F.col("levels")))
    ).drop("of", "level", "levels")
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source", "slice").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("slice").alias("part"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")
    )
    rows = rows.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))

    inside = Window.partitionBy("source", "slice").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("offset") + F.sum("size").over(inside)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    drawn = F.col("reached") - F.col("size") / 2 < rest
    rows = rows.withColumns({"reached": reached, "epochs": epochs}).withColumn("drawn", drawn).select(
        "id", "source", "size", "source_size", "target", "key", "drawn",
        (F.col("epochs") + F.when(F.col("drawn"), 1).otherwise(0)).cast("int").alias("copies"),
    )
    rows = materialise(rows)
    # Rows with equal ids change together, so the change must not take one of them past the limits.
    copies = F.col("copies") + F.coalesce(F.col("change"), F.lit(0))
    copies = F.least(F.greatest(copies, F.lit(0)), F.lit(int(MOST_EPOCHS)))
    changed = F.col("source").eqNullSafe(F.col("changed source")) & F.col("id").eqNullSafe(F.col("changed id")) & (F.col("key") == F.col("changed key"))
    return rows.join(_exchange(rows), changed, "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")
    )


def _exchange(rows: DataFrame) -> DataFrame:
    """Per source, the document whose addition (1) or omission (-1) brings the words nearest to the target."""
    gaps = rows.groupBy(F.col("source").alias("of")).agg(
        (F.max("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap")
    )
    fits = F.when(F.col("gap") > 0, ~F.col("drawn") & (F.col("copies") < MOST_EPOCHS)).otherwise(F.col("drawn"))
    left = F.abs(F.abs("gap") - F.col("size"))
    near = rows.join(gaps, F.col("source").eqNullSafe(F.col("of"))).where(fits & (left < F.abs("gap")))
    best = near.groupBy("source").agg(F.min(F.struct(left.alias("left"), "key", "id", F.signum("gap").cast("int").alias("change"))).alias("best"))
    return best.select(F.col("source").alias("changed source"), F.col("best.id").alias("changed id"), F.col("best.key").alias("changed key"), "best.change")


def mix(spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", **columns: str) -> DataFrame:
    """The mixed corpus: the input's rows and columns, each document as often as the plan takes it."""
    plan = plan_mix(spark, docs, id_col=id_col, **columns)
    taken = plan.groupBy(F.col(id_col).alias("mix plan id")).agg(F.max("copies").alias("mix plan copies"))
    rows = docs.join(taken, F.col(id_col).eqNullSafe(F.col("mix plan id")))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix plan copies"))).alias("mix plan copy")
    return rows.select(*(F.col(f"`{c}`") for c in docs.columns), copies).drop("mix plan copy")
