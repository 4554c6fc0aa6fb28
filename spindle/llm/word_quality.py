"""A quality weight per document from its words, by built-in functions only.

Every distinct word of a text counts by its last two characters, which tell prose from tables,
shouting and debris in any language. Labelled documents tell how much each ending speaks for a
good text (naive Bayes). A text's sum is taken per character, so one that repeats itself gets
little. On a logistic curve, a text weighs a half where its sum lies ``MARGIN`` standard
deviations below the mean of good texts.

Defined results: a null or empty text has the sum 0; documents without a label don't teach;
without labels of both classes all documents weigh the same.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.operators.joins import materialise

#: Endings are hashed to so many numbers.
BUCKETS = 4096
#: Labelled documents that the weights are learned from, at most; a fixed choice by their ids' hashes.
LEARNED_FROM = 20_000
#: Where the curve is a half, and how much its exponent grows per standard deviation.
MARGIN, STEEPNESS = 3.0, 2.0


def _endings(text: Column) -> Column:
    words = F.array_distinct(F.split(F.coalesce(text, F.lit("")), " "))
    return F.transform(words, lambda word: F.pmod(F.hash(F.right(word, F.lit(2))), F.lit(BUCKETS)))


def _per_character(endings: Column, length: Column, weights: list[float]) -> Column:
    # As one text, the weights are a single literal of the plan.
    table = F.split(F.lit(" ".join(f"{w:.4f}" for w in weights)), " ").cast("array<double>")
    return F.aggregate(endings, F.lit(0.0), lambda total, ending: total + F.get(table, ending)) / (length + 1)


def with_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", quality_col: str = "quality") -> DataFrame:
    """The documents with ``quality_col``, 0 to 1, learned from labels (doc_id, quality 0 or 1).

    Runs jobs over the labelled texts when called. An input column of that name is replaced.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    marks = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("labelled id"), F.col("quality").alias("label"))
    # At most LEARNED_FROM pairs of numbers go to all tasks, and only their texts are split.
    marks = F.broadcast(marks.orderBy(F.xxhash64("labelled id"), "labelled id").limit(LEARNED_FROM))
    known = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text")).join(marks, F.col("id") == F.col("labelled id"))
    known = materialise(known.select("label", _endings(F.col("text")).alias("endings"), F.length("text").alias("length")))

    held = known.select("label", F.explode(F.array_distinct("endings")).alias("ending")).groupBy("ending")
    counted = held.agg(F.sum("label").alias("good"), F.count("*").alias("all")).collect()
    goods, total = known.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if goods in (0, total):
        return docs.withColumn(quality_col, F.lit(0.5))
    weights = [0.0] * BUCKETS
    for row in counted:
        good, bad = row["good"] + 0.5, row["all"] - row["good"] + 0.5
        weights[row["ending"]] = log(good / goods) - log(bad / (total - goods))
    sums = known.select("label", _per_character(F.col("endings"), F.col("length"), weights).alias("sum"))
    means = sums.groupBy("label").agg(F.avg("sum").alias("mean"), F.stddev_pop("sum").alias("spread")).orderBy("label")
    poor, good = means.collect()
    if good["mean"] <= poor["mean"]:
        return docs.withColumn(quality_col, F.lit(0.5))
    spread = max(good["spread"], (good["mean"] - poor["mean"]) / 20)
    place = (_per_character(_endings(text), F.length(text), weights) - good["mean"]) / spread + MARGIN
    return docs.withColumn(quality_col, 1 / (1 + F.exp(-STEEPNESS * place)))
