"""Ranked lexical search: the documents that match each stated item best, by exact integer scores.

A document's score for an item adds up, over the item's terms with repeats, the weight of the
term times its impact in the document, which grows with its occurrences and falls with the
document's length. Statistics cover all documents.

Documents are counted once into short lists of the terms that the items use. A task then
takes these lists in shards of bounded size and keeps the best documents per item:

1. In a shard, each term has a posting list. The documents of a list are clustered by
   similarity (to leaders from the list, on random projections), and each cluster is a block
   with the greatest impact that any of its documents has in each term.
2. An item's terms are taken from the rarest on, until all terms left together can't reach the
   score of its k-th best document.
3. The greatest impacts of a block, weighted by the item, bound the score of all its documents.
   Blocks are opened in the order of their bounds, and skipped only if the bound is too low.

Items are searched in batches of bounded text, whose terms go to all tasks.

Defined results: a null or empty text has no terms; documents that score 0 aren't returned; an
item gets fewer than k documents if fewer match, and none if it has no terms; equal rows of
items are one item, and texts that differ under one id are one item with the terms of all; rows
that repeat a document's id count in the statistics and are returned once, by the best score;
documents without an id count in the statistics only. Document ids are whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.operators.joins import materialise
from spindle.session import new_work_dir

#: Characters of the items searched together, and postings that a task holds at a time.
BATCH_CHARS, SHARD_POSTINGS = 1 << 20, 1 << 20
#: Documents of a posting list that a block holds on average, and the most blocks of a list.
BLOCK_DOCS, MOST_BLOCKS = 32, 256
#: Numbers that a document is projected to for clustering.
SKETCH = 16

_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of anything beyond ASCII; only A-Z become lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def _batches(items: DataFrame) -> Iterator[dict[object, Counter[bytes]]]:
    """Items with the counts of their terms, as many together as the limit on text allows."""
    batch: dict[object, Counter[bytes]] = {}
    size = 0
    # Ordered by id, so that the texts of one item are in one batch.
    for row in items.distinct().orderBy("item").toLocalIterator():
        if size >= BATCH_CHARS and row["item"] not in batch:
            yield batch
            batch, size = {}, 0
        batch.setdefault(row["item"], Counter()).update(terms_of(row["text"]))
        size += len(row["text"] or "")
    if batch:
        yield batch


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and the numbers and occurrences of those that the items use."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes, terms, times = [], [], []
            for text in frame["text"]:
                found = terms_of(text)
                used, often = np.unique(np.array([n for t in found if (n := numbers.get(t)) is not None], dtype=np.int32), return_counts=True)
                sizes.append(len(found))
                terms.append(used.tobytes())
                times.append(often.astype(np.int32).tobytes())
            yield frame[["doc", "known"]].assign(n=sizes, terms=terms, times=times)

    return docs.mapInPandas(count, "doc long, known boolean, n long, terms binary, times binary")


def _document_counts(counted: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the items' terms."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, dtype=np.int64)
        for frame in frames:
            total += np.bincount(np.frombuffer(b"".join(frame["terms"]), dtype=np.int32), minlength=size)
        term = np.flatnonzero(total)
        yield pd.DataFrame({"term": term, "df": total[term]})

    out = np.zeros(size, dtype=np.int64)
    for row in counted.select("terms").mapInPandas(add, "term int, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        out[row["term"]] = row["df"]
    return out


class Best:
    """The k best documents of one item so far."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.ids = self.scores = np.empty(0, dtype=np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in documents, some of which may be known; ``least`` is the lowest score that can still enter."""
        good = scores >= self.least
        if not good.any():
            return
        ids, scores = np.concatenate((self.ids, ids[good])), np.concatenate((self.scores, scores[good]))
        order = np.lexsort((-scores, ids))
        order = order[np.concatenate(([True], np.diff(ids[order]) != 0))]
        order = order[np.lexsort((ids[order], -scores[order]))][: self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = max(1, int(self.scores[-1]))


class Shard:
    """Documents of one task with their terms and impacts, and posting lists over them."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, weights: np.ndarray):
        self.ids, self.starts, self.terms, self.impacts, self.size = ids, starts, terms, impacts, len(weights)
        owners = np.repeat(np.arange(len(ids)), np.diff(starts))
        order = np.argsort(terms, kind="stable")
        self.posted = owners[order]
        self.lists = np.searchsorted(terms[order], np.arange(self.size + 1))
        self.greatest = np.zeros(self.size, dtype=np.int64)
        np.maximum.at(self.greatest, terms, impacts)
        axes = np.random.default_rng(3).standard_normal((self.size, SKETCH), dtype=np.float32)
        sketch = np.add.reduceat(axes[terms] * (weights[terms] * impacts).astype(np.float32)[:, None], starts[:-1])
        self.sketch = sketch / np.maximum(np.sqrt((sketch**2).sum(axis=1, keepdims=True)), 1e-30)

    def _entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the terms of the given documents lie, and where each document begins among them."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        begins = np.cumsum(sizes) - sizes
        return np.repeat(self.starts[docs] - begins, sizes) + np.arange(sizes.sum()), begins

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at, begins = self._entries(docs)
        return np.add.reduceat(wanted[self.terms[at]] * self.impacts[at], begins)

    def blocks(self, term: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents in clusters, with the greatest impact of each cluster in each term.

        The summaries of all clusters lie behind one another: terms, impacts, and where each begins.
        """
        docs = self.posted[self.lists[term] : self.lists[term + 1]]
        many = min(MOST_BLOCKS, -(-len(docs) // BLOCK_DOCS))
        leaders = docs[np.arange(many) * len(docs) // many]
        cluster = np.concatenate([
            (self.sketch[docs[i : i + 8192]] @ self.sketch[leaders].T).argmax(axis=1) for i in range(0, len(docs), 8192)
        ])
        order = np.argsort(cluster, kind="stable")
        docs, (_, cluster) = docs[order], np.unique(cluster[order], return_inverse=True)
        at, _ = self._entries(docs)
        owner = np.repeat(cluster, self.starts[docs + 1] - self.starts[docs])
        # Impacts are below 2**20, so one sort finds the greatest per cluster and term.
        keys = np.sort((owner * self.size + self.terms[at]) << 20 | self.impacts[at])
        keys = keys[np.concatenate((np.diff(keys >> 20) != 0, [True]))]
        owner, terms = np.divmod(keys >> 20, self.size)
        members = np.split(docs, np.flatnonzero(np.diff(cluster)) + 1)
        return members, terms, keys & ((1 << 20) - 1), np.searchsorted(owner, np.arange(len(members)))


def search_shard(shard: Shard, items: list[tuple[np.ndarray, np.ndarray]], best: list[Best]) -> None:
    """Add the shard's documents to the best of every item, given as its terms from the rarest on and their weights."""
    users: dict[int, list[tuple[int, int]]] = {}
    for item, (terms, weights) in enumerate(items):
        # What the terms from each one on can add at most.
        rest = np.cumsum((weights * shard.greatest[terms])[::-1])[::-1]
        for term, most in zip(terms.tolist(), rest.tolist()):
            users.setdefault(term, []).append((item, most))
    wanted = np.zeros(shard.size, dtype=np.int64)
    for term in sorted(users, key=lambda t: (shard.lists[t + 1] - shard.lists[t], t)):
        open_items = [item for item, most in users[term] if most >= best[item].least]
        if not open_items or shard.lists[term] == shard.lists[term + 1]:
            continue
        members, terms, greatest, begins = shard.blocks(term)
        for item in open_items:
            used, weights = items[item]
            wanted[used] = weights
            bounds = np.add.reduceat(wanted[terms] * greatest, begins)
            for block in np.argsort(-bounds):
                if bounds[block] < best[item].least:
                    break
                best[item].add(shard.ids[members[block]], shard.scores(members[block], wanted))
            wanted[used] = 0


def _search(counted: DataFrame, batch: dict[object, Counter[bytes]], numbers: dict[bytes, int], item_type: str, k: int) -> DataFrame:
    documents, length = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    counts = _document_counts(counted, len(numbers))
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * int(df) + 1))) for df in counts], dtype=np.int64)
    names, items = [*batch], []
    for terms in batch.values():
        used = np.array([numbers[t] for t in terms], dtype=np.int64)
        order = np.lexsort((used, counts[used]))
        items.append((used[order], (weights[used] * np.array([*terms.values()], dtype=np.int64))[order]))

    def shards(frames: Iterator[pd.DataFrame]) -> Iterator[Shard]:
        held, size = [], 0
        for frame in frames:
            for at in range(0, len(frame), 256):
                held.append(frame.iloc[at : at + 256])
                size += sum(map(len, held[-1]["terms"])) // 4
                if size >= SHARD_POSTINGS:
                    yield shard(pd.concat(held))
                    held, size = [], 0
        if held:
            yield shard(pd.concat(held))

    def shard(frame: pd.DataFrame) -> Shard:
        terms, times = (np.frombuffer(b"".join(frame[c]), dtype=np.int32).astype(np.int64) for c in ("terms", "times"))
        sizes = np.array([len(t) // 4 for t in frame["terms"]])
        slack = 25 + 75 * frame["n"].to_numpy() * documents // length
        impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(slack, sizes))
        return Shard(frame["doc"].to_numpy(), np.concatenate(([0], np.cumsum(sizes))), terms, impacts, weights)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(k) for _ in items]
        for part in shards(frames):
            search_shard(part, items, best)
        for name, found in zip(names, best):
            if len(found.ids):
                yield pd.DataFrame({"item": name, "doc": found.ids, "score": found.scores})

    return counted.where("known and length(terms) > 0").mapInPandas(search, f"item {item_type}, doc long, score long")


def ranked_search(
    spark: SparkSession, docs: DataFrame, items: DataFrame, *, k: int = 10,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The k best documents of each item: the item's id, ``rank`` from 1, the document's id and ``score``.

    Equal scores go to the smaller document id. Runs jobs when called, which write term counts
    and results to the checkpoint folder; documents are read once per batch of items.
    """
    out, type_of = new_work_dir(spark, "ranked-search"), items.schema[item_col].dataType.simpleString()
    doc = F.col(f"`{id_col}`").cast("long")
    rows = docs.select(F.coalesce(doc, F.lit(0)).alias("doc"), doc.isNotNull().alias("known"), F.col(f"`{text_col}`").alias("text"))
    stated = items.select(F.col(f"`{item_col}`").alias("item"), F.col(f"`{item_text_col}`").alias("text"))
    found = spark.createDataFrame([], f"item {type_of}, doc long, score long")
    for number, batch in enumerate(_batches(stated)):
        numbers = {term: n for n, term in enumerate(sorted(set().union(*batch.values())))}
        if not numbers:
            continue
        counted = materialise(_count_terms(rows, numbers))
        _search(counted, batch, numbers, type_of, k).write.parquet(f"{out}/{number}")
        found = found.union(spark.read.schema(found.schema).parquet(f"{out}/{number}"))
    best = found.groupBy("item", "doc").agg(F.max("score").alias("score"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
