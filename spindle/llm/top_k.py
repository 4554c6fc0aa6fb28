"""Exact top-k search by inner product, with vectors stored dimension block by block.

Queries and candidates are packed into blocks of bounded size, and every block of
queries meets every block of candidates. In a pair of blocks, products are summed one
block of dimensions at a time. After each, the Cauchy-Schwarz inequality bounds what the
remaining dimensions can still add: candidates whose bound lies below the k-th best
certain score of a query are dropped, and the survivors are moved together. The k best
of each pair of blocks are merged per query.

Scores are exact integers. Defined results: vectors that are null, empty or hold null or
non-finite components take no part; vectors of different lengths don't meet; equal scores
go to the smaller id; a query with fewer than k candidates gets all of them; repeated rows
are candidates of their own, but a query never meets its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one packed block.
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096
#: Dimensions summed between two rounds of pruning.
DIMENSIONS = 16
#: Components become floor(SCALE * x).
SCALE = 1024.0
#: Sums of products below this size are exact in floating point.
EXACT = float(1 << 53)


def _packed(vectors: DataFrame, rows: int, prefix: str) -> DataFrame:
    """Blocks of at most ``rows`` equally long vectors: ids, and components one dimension after another."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(width: int) -> pd.DataFrame:
            held = waiting.pop(width)
            ids = np.array([i for i, _ in held], dtype=np.int64)
            values = np.ascontiguousarray(np.stack([v for _, v in held], axis=1))
            return pd.DataFrame({f"{prefix}_ids": [ids.tobytes()], f"{prefix}_values": [values.tobytes()], f"{prefix}_width": [width]})

        for frame in frames:
            for row_id, vector in zip(frame["id"], frame["vector"]):
                values = np.floor(np.asarray(vector, dtype=np.float64) * SCALE)
                waiting.setdefault(len(values), []).append((row_id, values))
                if len(waiting[len(values)]) == rows:
                    yield block(len(values))
        for width in [*waiting]:
            yield block(width)

    return vectors.mapInPandas(pack, f"{prefix}_ids binary, {prefix}_values binary, {prefix}_width int")


def best_of_blocks(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query's number with the positions and scores of its k best candidates.

    Both matrices hold one dimension in a row. ``own`` and ``ids`` are the vectors' ids.
    """
    width = len(queries)
    cuts = [*range(0, width, DIMENSIONS), width]
    # Squared lengths of what lies beyond each cut, for the bound on the rest.
    rest_q = np.stack([np.sqrt((queries[c:] ** 2).sum(axis=0)) for c in cuts])
    rest_c = np.stack([np.sqrt((candidates[c:] ** 2).sum(axis=0)) for c in cuts])
    exact = rest_q[0].max(initial=0) * rest_c[0].max(initial=0) < EXACT
    first = queries[: cuts[1]].T @ candidates[: cuts[1]]
    for q in range(queries.shape[1]):
        alive = np.flatnonzero(ids != own[q])
        if not exact:
            column = [int(x) for x in queries[:, q]]
            sums = np.array([sum(a * int(b) for a, b in zip(column, candidates[:, i])) for i in alive], dtype=object)
        else:
            sums = first[q, alive]
            for step in range(1, len(cuts)):
                slack = rest_q[step, q] * rest_c[step, alive] * (1 + 1e-9) + 1e-6
                if len(alive) > k:
                    certain = np.partition(sums - slack, len(alive) - k)[len(alive) - k]
                    keep = sums + slack >= certain
                    alive, sums = alive[keep], sums[keep]
                if step + 1 < len(cuts):
                    part = slice(cuts[step], cuts[step + 1])
                    sums = sums + queries[part, q] @ candidates[part][:, alive]
        top = sorted(range(len(alive)), key=lambda i: (-sums[i], ids[alive[i]]))[:k] if not exact else np.lexsort((ids[alive], -sums))[:k]
        yield q, alive[top], sums[top]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The k candidates (id, vector) with the highest integer inner product for each query (id, vector).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    usable = F.expr("size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    stated = queries.where("id is not null").where(usable)
    left = _packed(stated.repartition(stated.count() // QUERY_BLOCK + 1), QUERY_BLOCK, "q")
    right = _packed(candidates.where("id is not null").where(usable), CANDIDATE_BLOCK, "c")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples(index=False):
                if pair.q_width != pair.c_width:
                    continue
                own, ids = (np.frombuffer(x, dtype=np.int64) for x in (pair.q_ids, pair.c_ids))
                q, c = (np.frombuffer(x).reshape(pair.q_width, -1) for x in (pair.q_values, pair.c_values))
                best = [(own[at], i, int(s)) for at, found, scores in best_of_blocks(q, c, own, ids, k) for i, s in zip(ids[found], scores)]
                yield pd.DataFrame(best, columns=["query_id", "vec_id", "score"])

    # Every block of the stated queries meets every block of candidates: a few rows of packed vectors each.
    found = left.crossJoin(right).mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
