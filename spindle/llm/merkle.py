"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

The rows of a group are leaves in the order of their ids. Every run of eight neighbours
becomes one parent, level by level, until one node is left, the group's ``subroot``. The
subroots, in the order of the groups, give the ``root`` in the same way. A row's proof
lists the siblings that it and its ancestors have on their left and right: whoever holds a
row, its proof and the root can tell whether the row is as it was.

A level is one window: neighbours at the fixed distances 1 to 7 before and behind a node are
its siblings where its slot in the run and the length of the run say so, and the first node
of each run makes the parent. No window covers a whole group: leaves are numbered by an
ordered table, and windows hold stretches of 64 runs.

Defined results: a null value is stated as ``-``, so it differs from an empty text; null is a
group of its own, the first one; rows without an id come first in their group; rows with
equal ids are leaves of their own, in the order of their digests; a group of one row has that
leaf as its subroot; an empty table gives an empty result. The table of groups (one row each)
is numbered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.operators.joins import materialise

#: Nodes that share a parent, and nodes that a window sorts together.
RUN = 8
STRETCH = 64 * RUN


def leaf_digest(*values: Column) -> Column:
    """SHA-256 in hex of all values, each stated with its length, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    stated = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*stated), 256)


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests left and right of each node in its run, each as one text."""
    slot = F.col("at") % RUN
    length = F.least(F.lit(RUN), F.col("size") - F.col("at") + slot)
    stretch = Window.partitionBy("tree", F.expr(f"at div {STRETCH}")).orderBy("at")
    before = [F.when(slot >= i, F.lag("digest", i).over(stretch)) for i in range(RUN - 1, 0, -1)]
    behind = [F.when(slot + i < length, F.lead("digest", i).over(stretch)) for i in range(1, RUN)]
    return nodes.withColumns({"left": F.concat_ws("", *before), "right": F.concat_ws("", *behind)})


def _parents(nodes: DataFrame) -> DataFrame:
    first = _with_siblings(nodes).where(F.col("at") % RUN == 0)
    return first.select(
        "tree", F.expr(f"at div {RUN}").alias("at"), F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"),
        F.sha2(F.concat("digest", "right"), 256).alias("digest"),
    )


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes (tree, at, size, digest) and all levels above them, each written once."""
    levels, most = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        levels.append(materialise(_parents(levels[-1].where("size > 1").select("tree", "at", "size", "digest"))))
        most = -(-most // RUN)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of every tree, wherever its height puts it."""
    tops = levels[0].where("size = 1").select("tree", "digest")
    for level in levels[1:]:
        tops = tops.union(level.where("size = 1").select("tree", "digest"))
    return tops


def _proven(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with what ``tops`` (tree, proof, ...) says of its trees, and proofs drawn out down to it."""
    given = [c for c in tops.columns if c not in ("tree", "proof")]
    above = None
    for level in reversed(levels):
        proven = level.where("size = 1").join(tops, "tree")
        if above is not None:
            up = above.select(F.col("tree").alias("up_tree"), F.col("at").alias("up_at"), *given, F.col("proof").alias("up_proof"))
            inner = _with_siblings(level.where("size > 1"))
            inner = inner.join(up, (F.col("tree") == F.col("up_tree")) & (F.expr(f"at div {RUN}") == F.col("up_at")))
            proof = F.concat(F.array(F.struct("left", "right")), F.col("up_proof"))
            proven = inner.withColumn("proof", proof).select(*proven.columns).union(proven)
        above = proven
    return above


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows (group, id, digest, ...) with the number of their tree, their place in it and its size.

    An ordered copy is written with ascending serial numbers. Counts per written part then
    tell how far a part's first row is into its group.
    """
    order = [F.col(c).asc_nulls_first() for c in ("group", "id", "digest")]
    ranked = materialise(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("serial", F.monotonically_increasing_id())
    ).withColumn("part", F.shiftright("serial", 33))
    parts = materialise(ranked.groupBy("group", "part").agg(F.min("serial").alias("first"), F.count("*").alias("n")))
    groups = parts.groupBy("group").agg(F.sum("n").alias("size"))
    groups = groups.withColumn("tree", F.row_number().over(Window.orderBy(F.col("group").asc_nulls_first())).cast("long") - 1)
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col("group").alias("of"), F.col("part").alias("of_part"), (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")
    ).join(groups, F.col("of").eqNullSafe(F.col("group"))).drop("group")
    starts = materialise(starts)
    placed = ranked.join(starts, F.col("group").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    return placed.withColumn("at", F.col("serial") + F.col("shift")).drop("of", "of_part", "shift", "serial", "part")


def merkle_proofs(spark: SparkSession, rows: DataFrame, *, id_col: str, group_col: str, leaf_col: str = "leaf") -> DataFrame:
    """All rows with their group's ``subroot``, the ``root`` and their ``proof``.

    ``leaf_col`` holds each row's digest, as :func:`leaf_digest` makes it. The proof is an
    array of (left, right) texts from the leaf up to the root. Other columns are kept; input
    columns named like the three new ones are replaced. Leaves and all levels above them are
    written to the checkpoint folder while the plan is built, so rows should be narrow.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    named = rows.select(
        F.col(f"`{group_col}`").alias("group"), F.col(f"`{id_col}`").alias("id"), F.col(f"`{leaf_col}`").alias("digest"),
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
    )
    # The digests are written before the ordering samples them, so that texts are read once.
    leaves = _numbered(materialise(named))
    levels = _levels(leaves)
    subroots = materialise(_tops(levels))
    forest = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(subroots.count()).cast("long").alias("size"), "digest")
    upper = _levels(forest)
    roots = _tops(upper).select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    tops = _proven(upper, roots).select(F.col("at").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return _proven(levels, materialise(tops)).select("row.*", "subroot", "root", "proof")
