"""Ranked search and near-duplicate vectors against brute force, on small rows made up here."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from spindle.llm import ranked_search as search
from spindle.llm.ranked_search import ranked_search
from spindle.llm.similar_vectors import near_vectors

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def best_by_brute_force(docs, items, k):
    counted = [(i, Counter(words(text))) for i, text in docs]
    n_docs, length = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    out = set()
    for item, text in items:
        scores = {}
        for doc, c in counted:
            slack = 25 + 75 * c.total() * n_docs // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * slack)) for t in words(text)
            )
            if doc is not None and score > 0:
                scores[doc] = max(score, scores.get(doc, 0))
        order = sorted(scores, key=lambda d: (-scores[d], d))[:k]
        out |= {(item, rank, doc, scores[doc]) for rank, doc in enumerate(order, 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_search_finds_the_best_documents(spark, monkeypatch, small):
    if small:  # Many batches, shards and blocks.
        monkeypatch.setattr(search, "BATCH_CHARS", 40)
        monkeypatch.setattr(search, "SHARD_POSTINGS", 300)
        monkeypatch.setattr(search, "BLOCK_DOCS", 3)
    rng = np.random.default_rng(2)
    vocabulary = [f"w{i}" for i in range(60)]
    often = 1 / np.arange(1, 61)
    draw = lambda n: " ".join(rng.choice(vocabulary, n, p=often / often.sum()))
    docs = [(i, draw(rng.integers(1, 40))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "ÉTÉ été W5-w6_w7 İ"), (403, "w9 " * 30_000), (404, docs[3][1]), (None, "w5 w6"), (7, "w59 w58 w57"), (2**60 + 1, "w59")]
    items = [(i, draw(12)) for i in range(12)] + [(20, None), (21, "!?"), (22, "w59 W59 ÉtÉ"), (23, "unknown"), (24, "w0")]
    found = ranked_search(
        spark, spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items + items[:1], "item_id long, text string"), k=5,
    )
    assert {tuple(r) for r in found.collect()} == best_by_brute_force(docs, items, 5)


def test_search_without_rows(spark):
    docs, items = (spark.createDataFrame([], s) for s in ("doc_id long, text string", "item_id long, text string"))
    item = spark.createDataFrame([(1, "a")], items.schema)
    assert ranked_search(spark, docs, item).collect() == ranked_search(spark, docs, items).collect() == []


def linked_by_brute_force(rows):
    usable = [
        (n, row) for n, row in enumerate(rows)
        if row[2] is not None and row[1] and all(x is not None and math.isfinite(x) for x in row[1]) and any(row[1])
    ]
    links, root = Counter(), list(range(len(rows)))
    for n, (a, one) in enumerate(usable):
        for b, other in usable[n + 1 :]:
            if one[2] == other[2] and len(one[1]) == len(other[1]):
                x, y = (np.array(v, dtype=float) / np.abs(v).max() for v in (one[1], other[1]))
                if x @ y / (math.sqrt(x @ x) * math.sqrt(y @ y)) >= 0.98:
                    links.update((a, b))
                    root = [root[a] if r == root[b] else r for r in root]
    ids = {}
    for n, row in enumerate(rows):
        ids.setdefault(root[n], []).append(row[0])
    least = {r: min((i for i in members if i is not None), default=None) for r, members in ids.items()}
    return sorted((str(row[0]), links[n], str(least[root[n]])) for n, row in enumerate(rows))


@pytest.mark.parametrize(("width", "chunk"), [(64, 4096), (64, 10), (20, 10), (3, 10)])
def test_near_vectors_are_all_linked(spark, width, chunk):
    rng = np.random.default_rng(width)
    centres = rng.standard_normal((40, width))
    near = np.repeat(centres, 8, axis=0) + rng.standard_normal((320, width)) * 0.14
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(near)]
    rows += [(i + 400, rows[5][1], 1) for i in range(30)]
    rows += [
        (500, None, 1), (501, [], 1), (502, [0.0] * width, 1), (503, [math.nan] * width, 1), (504, [1.0, None], 1), (505, [1.0, math.inf], 1),
        (506, rows[0][1], None), (507, [1e200 * x for x in rows[0][1]], 0), (508, [1.0, 0.0, 0.0, 0.0], 1), (509, [49.0, 7.0, 5.0, 5.0], 1),
        (None, rows[0][1], 0), (3, rows[3][1], 1),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    found = near_vectors(spark, table, chunk=chunk).collect()
    assert sorted((str(r.vec_id), r.n_links, str(r.component_id)) for r in found) == linked_by_brute_force(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found if r.vec_id is not None)


def test_near_vectors_without_rows(spark):
    assert near_vectors(spark, spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
