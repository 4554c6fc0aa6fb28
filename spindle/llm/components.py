"""Connected components of a graph given by its edges, for graphs larger than one machine."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.frequent_keys import join_counted
from spindle.session import new_work_dir


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The least member of each node's component, as (node, root), for undirected edges (a, b).

    In every round each node points its neighbours and itself to the least node among
    them, until only stars are left and a round changes nothing: a handful of rounds for groups
    of similar texts, and slowly more for longer paths. Each round is written to the checkpoint
    folder, so a lost executor costs one round at most. The neighbours of a node that has very
    many are spread over all tasks.
    Loops and repeated edges don't matter; edges with a null end are ignored; nodes that
    only have loops are in no edge and don't appear.
    """
    out = new_work_dir(spark, "components")

    def stars(pairs: DataFrame, number: int) -> tuple[DataFrame, tuple]:
        path = f"{out}/{number}"
        kept = pairs.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
        kept.write.parquet(path)
        written = spark.read.schema(kept.schema).parquet(path)
        check = written.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        return written, tuple(check)

    current, before = stars(edges.select("a", "b"), 0)
    for number in count(1):
        near = current.select(F.col("node").alias("u"), F.col("root").alias("v")).union(current.select("root", "node"))
        least = near.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.count("*").alias("n"))
        least.write.parquet(f"{out}/least-{number}")
        least = spark.read.schema(least.schema).parquet(f"{out}/least-{number}")
        moved = join_counted(near, least, ["u"], 2 * before[0]).select(F.col("v").alias("a"), F.col("m").alias("b"))
        current, now = stars(moved.union(least.select("u", "m")), number)
        if now == before:
            break
        before = now
    return current.union(current.select("root", "root").distinct())
