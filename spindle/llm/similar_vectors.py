"""Near duplicates among vectors: all pairs of equally labelled ones with a cosine of 0.98 or more.

Vectors of length one are near in angle exactly when they are near in space. A rotation
spreads their differences over all dimensions, which are then cut into blocks. If two
vectors are within a squared distance d, then in at least one block they are within the
share of d that belongs to the block's dimensions. So each block is joined on its own:

1. Equal vectors become one node, however many copies there are.
2. In each block a node lives in one cell of a grid over the block's first dimensions, and
   visits those later cells that lie within the block's distance. More vectors of a label
   mean more dimensions in the grid. Every near pair thus meets once in each block.
3. A task compares the nodes of one cell, or two chunks of a crowded cell, and verifies the
   pairs within the block's distance on the whole vectors. A pair near in several blocks
   counts in the one where it is nearest for the block's size.
4. Tasks return one row per node: how many vectors it links to, and its group.

Defined results: vectors that are null, empty, zero or hold null or non-finite components,
and those without a label, link with nothing; vectors of different lengths don't link; rows
without an id take part, but never name a group that has an id; repeated rows are copies; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.components import connected_components
from spindle.operators.joins import materialise

COSINE = 0.98
#: Dimensions of one block.
BLOCK = 16
#: Nodes that a task compares with each other, and the most grid dimensions of a block.
CHUNK, MOST_CUT = 4096, 6
#: Rounding that distances are allowed, so that no pair is lost before its exact check.
SLACK = 1e-9
_PAIRS = 1 << 16


@cache
def _rotation(width: int) -> np.ndarray:
    """A fixed random rotation, one row per new dimension."""
    return np.ascontiguousarray(np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0].T)


def _cuts(width: int) -> np.ndarray:
    """Where the blocks begin; their sizes differ by one at most."""
    return np.linspace(0, width, -(-width // BLOCK) + 1).astype(int)


def unit_vectors(vectors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The vectors scaled by powers of two, which is exact and keeps squares finite, and their lengths."""
    values = np.stack(vectors).astype(np.float64)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])
    return values, np.sqrt((values**2).sum(axis=1))


def rotated(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The vectors at length one after the rotation.

    Each result is summed on its own, so a vector gets the same digits in every task.
    """
    turn, width = _rotation(values.shape[1]), values.shape[1]
    out = np.empty_like(values)
    step = max(1, (1 << 20) // width**2)
    for at in range(0, len(values), step):
        part = values[at : at + step] / lengths[at : at + step, None]
        out[at : at + step] = (part[:, None, :] * turn).sum(axis=2)
    return out


def cells(points: np.ndarray, block: int, cut: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """The grid cells that points touch in a block: their numbers, the cells, and whether they live there.

    Cells are four times as wide as the block's distance, so only the nearest side of a
    cell can be in reach in any dimension.
    """
    width = points.shape[1]
    first, end = _cuts(width)[block : block + 2]
    reach = 2 * (1 - COSINE) * (end - first) / width * (1 + SLACK) + SLACK
    side, cut = 4 * np.sqrt(reach), min(cut, end - first)
    place = points[:, first : first + cut] / side
    home = np.floor(place).astype(np.int64)
    upper = place - home > 0.5
    gap = (np.where(upper, home + 1 - place, place - home) * side) ** 2
    scale = np.int64(1024) ** np.arange(cut)
    own = ((home + 512) * scale).sum(axis=1)
    yield np.arange(len(points)), own, True
    moves = np.where(upper, 1, -1) * scale
    for chosen in range(1, 1 << cut):
        dims = [d for d in range(cut) if chosen >> d & 1]
        # The last dimension that differs orders two cells, so of two points only one visits the other.
        near = np.flatnonzero((gap[:, dims].sum(axis=1) <= reach) & upper[:, dims[-1]])
        if len(near):
            yield near, own[near] + moves[near][:, dims].sum(axis=1), False


def _merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least members of all groups after linking a with b."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def compare_nodes(values: np.ndarray, lengths: np.ndarray, copies: np.ndarray, lives: np.ndarray, side: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Links found in one block among the nodes of a cell: copies linked to each node, and its group's least member.

    With two sides only pairs between them count; two visitors of the cell meet elsewhere.
    """
    n, width = values.shape
    points, cuts = rotated(values, lengths), _cuts(values.shape[1])
    first, end = cuts[block : block + 2]
    reach = 2 * (1 - COSINE) * (end - first) / width * (1 + SLACK) + SLACK
    part = points[:, first:end]
    squares = (part**2).sum(axis=1)
    one = side == side.min()
    left, right = np.flatnonzero(one), np.flatnonzero(one if one.all() else ~one)
    counts, root = np.zeros(n, dtype=np.int64), np.arange(n)
    for at in range(0, len(left), 256):
        rows = left[at : at + 256]
        near = squares[rows, None] + squares[right] - 2 * part[rows] @ part[right].T <= reach
        near &= lives[rows, None] | lives[right]
        if one.all():
            near &= rows[:, None] < right
        found = np.nonzero(near)
        for start in range(0, len(found[0]), _PAIRS):
            a, b = rows[found[0][start : start + _PAIRS]], right[found[1][start : start + _PAIRS]]
            shares = np.add.reduceat((points[a] - points[b]) ** 2, cuts[:-1], axis=1) / np.diff(cuts)
            own = shares.argmin(axis=1) == block
            a, b = a[own], b[own]
            linked = np.einsum("ij,ij->i", values[a], values[b]) / (lengths[a] * lengths[b]) >= COSINE
            a, b = a[linked], b[linked]
            np.add.at(counts, a, copies[b])
            np.add.at(counts, b, copies[a])
            root = _merged(root, a, b)
    return counts, root


def _compare(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values(["side", "node"])
    side = frame["side"].to_numpy()
    counts, root = np.zeros(len(frame), dtype=np.int64), np.arange(len(frame))
    if (side.min() == side.max()) == bool(frame["alone"].iloc[0]):
        values, lengths = unit_vectors([*frame["vector"]])
        copies, lives = frame["copies"].to_numpy(), frame["lives"].to_numpy()
        counts, root = compare_nodes(values, lengths, copies, lives, side, int(frame["block"].iloc[0]))
    nodes = frame["node"].to_numpy()
    found = pd.DataFrame({"node": nodes, "near": nodes[root], "links": counts})
    return found[(counts > 0) | (root != np.arange(len(root)))]


def near_vectors(
    spark: SparkSession, vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", chunk: int = CHUNK
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows linked directly, copies included; ``component_id`` is the
    least id that links lead to; ``kept`` marks the row of that id. Intermediate tables are
    written to the checkpoint folder while the plan is built.
    """
    vector = F.col("vector")
    usable = F.expr(
        "label is not null and size(vector) > 0 and exists(vector, x -> x != 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector"), F.col(f"`{label_col}`").alias("label"))
    # 128 bits of hashes name a vector; seeds make the two halves independent.
    name = F.concat(*(F.hex(F.xxhash64(F.lit(seed), F.col("label"), vector)) for seed in (1, 2)))
    named = rows.withColumn("node", F.when(F.coalesce(usable, F.lit(False)), name))

    labels = named.where("node is not null").groupBy(F.col("label").alias("of"), F.size(vector).alias("width")).agg(F.count("*").alias("n"))
    labels = labels.withColumn("cut", F.least(F.lit(MOST_CUT), F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / (4 * chunk))))).cast("int"))
    nodes = named.where("node is not null").groupBy("node").agg(
        F.any_value("label").alias("label"), F.any_value("vector").alias("vector"), F.min("id").alias("least"), F.count("*").alias("copies")
    )
    nodes = nodes.join(materialise(labels), (F.col("label") == F.col("of")) & (F.size("vector") == F.col("width")))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (width, cut), same in frame.groupby(["width", "cut"]):
                same = same.reset_index(drop=True)
                points = rotated(*unit_vectors([*same["vector"]]))
                for block in range(len(_cuts(width)) - 1):
                    for at, cell, lives in cells(points, block, cut):
                        yield same.loc[at, ["node", "label"]].assign(width=width, block=block, cell=cell, lives=lives)

    label_type = named.schema["label"].dataType.simpleString()
    nodes = materialise(nodes.select("node", "label", "vector", "least", "copies", "width", "cut"))
    placed = materialise(
        nodes.select("node", "label", "vector", "width", "cut").mapInPandas(place, f"node string, label {label_type}, width int, block int, cell long, lives boolean")
    )
    cell = ["label", "width", "block", "cell"]
    crowded = placed.groupBy(*cell).agg(F.ceil(F.count("*") / chunk).cast("int").alias("chunks"))
    members = placed.join(materialise(crowded), cell).withColumn("side", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
    # Each chunk of a cell meets every chunk of it, itself included.
    met = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        *cell, F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"),
        "side", (F.col("side") == F.col("other")).alias("alone"), "lives", "node",
    )
    met = met.join(nodes.select("node", "vector", "copies"), "node")
    linked = materialise(met.groupBy(*cell, "i", "j").applyInPandas(_compare, "node string, near string, links long"))

    roots = connected_components(spark, linked.select(F.col("node").alias("a"), F.col("near").alias("b")))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "least", "copies").join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = known.groupBy("root").agg(F.min("least").alias("component"))
    known = known.join(groups, "root").select(
        F.col("node").alias("known"), "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.coalesce("component", "id")
    return named.select("id", "node").join(known, F.col("node") == F.col("known"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
