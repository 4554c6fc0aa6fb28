"""The Merkle manifest against a plain recursive version, on small rows made up here."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from spindle.llm.merkle import folded_root, leaf_digest, merkle_proofs, proof_digest


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root over some nodes, and each node's siblings level by level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
    root, above = tree([digest(*run) for run in runs])
    return root, [
        [("".join(run[:i]), "".join(run[i + 1 :])), *path] for run, path in zip(runs, above) for i in range(len(run))
    ]


def with_proofs(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, root int").repartition(5)
    leaves = table.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    return merkle_proofs(spark, leaves, id_col="doc_id", group_col="lang")


@pytest.mark.parametrize("size", [1, 8, 9, 64, 700])
def test_manifest_matches_a_plain_tree(spark, size):
    rows = [(i * 7, "en", f"text {i}", 0) for i in range(size)] + [(1, "de", "", 0), (2, "de", None, 0), (3, None, "ß", 0), (None, "Zu", "x", 0), (5, "Zu", "y", 0)]
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append(row)
    trees = [tree([leaf(*row[:3]) for row in group]) for group in groups.values()]
    root, tops = tree([subroot for subroot, _ in trees])
    want = {}
    for group, (subroot, paths), top in zip(groups.values(), trees, tops):
        for row, path in zip(group, paths):
            want[row[0], row[1]] = (subroot, root, digest(*(a + b for a, b in path + top)), root)
    found = with_proofs(spark, rows).select(
        "doc_id", "lang", "subroot", "root", proof_digest(F.col("proof")), folded_root(F.col("leaf"), F.col("proof"))
    )
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == want


def test_changed_rows_fail(spark):
    found = with_proofs(spark, [(i, "en", "A" if i % 3 else "a", 0) for i in range(30)])
    changed = leaf_digest(F.col("doc_id"), F.col("lang"), F.lower("text"))
    for row in found.select("doc_id", (folded_root(changed, F.col("proof")) == F.col("root")).alias("same")).collect():
        assert row.same == (row.doc_id % 3 == 0)


def test_repeated_and_missing_rows(spark):
    found = with_proofs(spark, [(1, "en", "a", 0)] * 20)
    assert found.where(folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 20
    assert with_proofs(spark, []).collect() == []
