"""Joining near-duplicate texts by the Jaccard similarity of their five-word shingles.

1. Texts with the same set of shingles are one node, however many copies there are.
2. Nodes that agree in a whole band of MinHash values are candidates. A band costs one
   row per node, and a bucket of n nodes gives n edges to its least node, not all pairs.
3. Connected candidates are brought together, in blocks of bounded size. Within a pair of
   blocks, MinHash values are compared a few at a time: a pair of texts is dropped as soon
   as the posterior probability that its similarity reaches the threshold, given the
   matches so far, falls below a tolerance. The rest is verified exactly.
4. Blocks return one row per node: how many texts it links to, and the group it is in.

Defined results: a null text counts as empty; equal texts are always linked, empty ones
too; a text of one to four words is a single shingle; repeated rows count as copies; texts
that share an id, or have none, are each compared; a class of rows without ids has no
``class_id``; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.components import connected_components
from spindle.llm.frequent_keys import join_counted
from spindle.session import new_work_dir

WORDS = 5
SIMILARITY = 0.8
#: 60 bands of 8 values miss a pair at the threshold once in 60,000.
BANDS, ROWS = 60, 8
#: Values compared after the bands, in steps, and the posterior probability below which a pair is dropped.
COMPARED, STEP, TOLERANCE = 128, 32, 1e-6
#: Nodes that a task compares with each other.
BLOCK = 2000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HASHES = np.random.default_rng(5).integers(0, 1 << 31, BANDS * ROWS + COMPARED, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.full(size, b, dtype=np.uint64)) for b in (_BASE, _INVERSE))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of five words; of the whole text if it has fewer."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    inside = np.concatenate(([False], ~((codes == 32) | ((codes >= 9) & (codes <= 13)) | (codes == 160)), [False]))
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = turns[::2], turns[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    power, inverse = _powers(1 << int(len(codes)).bit_length())
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[: len(codes)])))
    words = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    size = min(WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        runs = runs * np.uint64(_BASE) + words[i : i + len(runs)]
    return np.unique(_mixed(runs))


def min_hashes(values: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The least value of a non-empty set under each of several hash functions."""
    short, least = (values >> np.uint64(32)).astype(np.uint32), np.full(len(hashes), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (hashes[:, None] * short[None, at : at + 2048]).min(axis=1), out=least)
    return least


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal keys make two sets candidates."""
    least = min_hashes(values, _HASHES[: BANDS * ROWS]).astype(np.uint64).reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in least.T:
        keys = _mixed(keys * np.uint64(_BASE) + row)
    return keys.view(np.int64)


@cache
def least_matches(compared: int, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> int:
    """Fewest matches among the compared values with which a pair may still reach the similarity.

    With a uniform prior the posterior is a beta distribution, whose upper tail is a
    binomial sum.
    """
    n, tail = compared + 1, 0.0
    for matches in range(compared + 1):
        tail += comb(n, matches) * similarity**matches * (1 - similarity) ** (n - matches)
        if tail >= tolerance:
            return matches
    return compared


def likely_pairs(left: np.ndarray, right: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two matrices of MinHash values that the posterior doesn't rule out."""
    matches = np.zeros((len(left), len(right)), dtype=np.uint8)
    for column in range(STEP):
        matches += left[:, column, None] == right[None, :, column]
    a, b = np.nonzero(matches >= least_matches(STEP))
    if same:
        a, b = a[a < b], b[a < b]
    found = matches[a, b].astype(np.int64)
    for at in range(STEP, COMPARED, STEP):
        for column in range(at, at + STEP):
            found += left[a, column] == right[b, column]
        keep = found >= least_matches(at + STEP)
        a, b, found = a[keep], b[keep], found[keep]
    return a, b


def common_counts(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the given pairs of sets."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, feature, owned = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = owned[feature] > 1
    owners, feature = owners[shared], np.unique(feature[shared], return_inverse=True)[1]
    width = int(feature.max(initial=-1)) + 1
    if len(a) * 1e-5 < len(sets) ** 2 * width * 1e-10:
        return np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(a, b)], dtype=np.int64)
    total, order = np.zeros(len(a)), np.argsort(feature, kind="stable")
    owners, feature = owners[order], feature[order]
    for at in range(0, width, 2048):
        part = slice(*np.searchsorted(feature, (at, at + 2048)))
        present = np.zeros((len(sets), min(2048, width - at)), dtype=np.float32)
        present[owners[part], feature[part] - at] = 1
        total += (present @ present.T)[a, b]
    return total.astype(np.int64)


def links(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """All pairs between two groups of sets (numbers into ``sets``) that reach the similarity."""
    signs = np.stack([min_hashes(s, _HASHES[BANDS * ROWS :]) for s in sets])
    a, b = likely_pairs(signs[first], signs[second], same)
    a, b = first[a], second[b]
    if not len(a):
        return a, b
    used, numbers = np.unique(np.concatenate((a, b)), return_inverse=True)
    common = common_counts([sets[i] for i in used], numbers[: len(a)], numbers[len(a) :])
    sizes = np.array([len(s) for s in sets])
    linked = common >= SIMILARITY * (sizes[a] + sizes[b] - common) - 1e-9
    return a[linked], b[linked]


def _least_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member of each number's component."""
    label = np.arange(size)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(frame: pd.DataFrame) -> pd.DataFrame:
    """Links within a group of nodes, or between its two blocks, summed per node."""
    frame = frame.sort_values(["side", "node"])
    sets = [shingles(t) for t in frame["text"]]
    side = frame["side"].to_numpy()
    same = side.min() == side.max()
    a = b = np.empty(0, dtype=np.int64)
    if same == bool(frame["alone"].iloc[0]):
        a, b = links(sets, np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max()), same)
    copies = frame["copies"].to_numpy(dtype=float)
    count = np.bincount(a, copies[b], len(sets)) + np.bincount(b, copies[a], len(sets))
    nodes = frame["node"].to_numpy()
    return pd.DataFrame({"node": nodes, "near": nodes[_least_linked(len(sets), a, b)], "links": count.astype(np.int64)})


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its node, a 64-bit hash of its set of shingles, and its band keys."""
    for batch in batches:
        sets = [shingles(t) for t in batch.column("text").to_pylist()]
        nodes = [int.from_bytes(blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets]
        bands = [band_keys(s) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("digest"), pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["id", "digest", "node", "bands"],
        )


def _classes(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row's ``id``, the ``digest`` of its text, ``class_id`` and ``n_links``."""
    out = new_work_dir(spark, "near-duplicates")
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{out}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{out}/{name}")

    described = written(rows.mapInArrow(_describe, f"id {id_type}, digest long, node long, bands array<long>"), "documents")
    total = described.count()
    banded = described.groupBy("node").agg(F.any_value("bands").alias("bands")).select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    edges = banded.join(buckets, "band").where("node != least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()
    candidates = connected_components(spark, edges)

    # The text of a node is that of the row with its least id, or of any row if none has an id.
    held_digest = F.coalesce(F.min_by("digest", "id"), F.min("digest")).alias("held_digest")
    nodes = written(described.groupBy("node").agg(F.min("id").alias("least_id"), F.count("*").alias("copies"), held_digest), "nodes")
    sizes = candidates.groupBy("root").agg(F.count("*").alias("members"))
    known = written(candidates.join(sizes, "root").join(nodes, "node"), "candidates")
    n_known = known.count()
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    mixed = F.concat(F.lit("mixed "), F.pmod(F.xxhash64("root"), F.lit(n_known // BLOCK + 1)))
    placed = known.select(
        "node", "least_id", "held_digest", "copies", blocks.alias("blocks"),
        F.when(blocks > 1, F.col("root").cast("string")).otherwise(mixed).alias("part"),
        F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"),
    )

    # Candidates grow with the corpus, so their texts are matched by a shuffle at every size.
    same_row = F.col("id").eqNullSafe(F.col("least_id")) & (F.col("digest") == F.col("held_digest"))
    texts = rows.join(placed.hint("merge"), same_row).groupBy("node").agg(
        F.min("text").alias("text"), *(F.any_value(c).alias(c) for c in ("copies", "blocks", "part", "block"))
    )
    # Each block meets every block of its group, itself included.
    met = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "part", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        F.col("block").alias("side"), (F.col("block") == F.col("other")).alias("alone"), "node", "copies", "text",
    )
    linked = written(met.groupBy("part", "i", "j").applyInPandas(_compare, "node long, near long, links long"), "links")

    roots = connected_components(spark, linked.select(F.col("node").alias("a"), F.col("near").alias("b")))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links")).where("links > 0")
    members = written(counts.join(roots, "node").join(nodes.select("node", "least_id"), "node"), "members")
    least = written(members.groupBy("root").agg(F.min("least_id").alias("class_id"), F.count("*").alias("n")), "classes")
    named = join_counted(members.select("node", "root", "links"), least, ["root"], members.count())
    # Nodes without links are classes of their own.
    classes = nodes.join(named, "node", "left").select(
        "node", F.when(F.col("root").isNull(), F.col("least_id")).otherwise(F.col("class_id")).alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("copies").alias("n"),
    )
    return join_counted(described.select("id", "digest", "node"), written(classes, "result"), ["node"], total)


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``class_id`` and ``n_links``.

    ``class_id`` is the least id among the documents connected by links; ``n_links`` counts
    the documents, copies included, whose similarity with this one is 0.8 or more.
    Intermediate tables are written to the checkpoint folder while the plan is built.
    """
    return _classes(spark, docs, id_col, text_col).select(F.col("id").alias(id_col), "class_id", "n_links")


def one_of_each(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each class the one with the least id stays, and rows without an id."""
    gone = _classes(spark, docs, id_col, text_col).where("id != class_id").select(
        F.col("id").alias("near duplicate id"), F.col("digest").alias("near duplicate digest")
    )
    same_row = (F.col(id_col) == F.col("near duplicate id")) & (F.xxhash64(text_col) == F.col("near duplicate digest"))
    return docs.join(gone.hint("merge"), same_row, "left_anti")
