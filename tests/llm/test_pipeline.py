"""The corpus pipeline stage by stage on a small corpus with odd rows, all made up for the test."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.test_corpus import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder: str, empty: bool = False) -> None:
    """Good and poor documents with labels, a shared passage, copies, a repeated row, null and empty values."""
    passage = prose(5000, 80)
    texts = {i: prose(i, 90) for i in range(120)}
    texts |= {200 + i: prose(i, 60).replace(" ", "$$$ ") for i in range(60)}
    texts |= {300: f"{prose(300, 70)}.\n{passage}", 301: f"{prose(301, 70)}.\n{passage}", 302: texts[7], 303: texts[7]}
    texts |= {304: None, 305: ""}
    rows = [(i, t, "en", "a" if i % 3 else None, len(t or "")) for i, t in texts.items()]
    rows += [rows[3], (None, prose(400, 90), None, "b", None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    labels = spark.createDataFrame([(i, int(i < 200)) for i in texts if i < 300] + [(None, 1), (1, None)], "doc_id long, quality int")
    (docs.limit(0) if empty else docs).coalesce(1).write.parquet(f"{folder}/documents.parquet")
    (labels.limit(0) if empty else labels).coalesce(1).write.parquet(f"{folder}/labels.parquet")


def test_every_stage_takes_effect(spark, scratch_dir):
    write_corpus(spark, scratch_dir)
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        results[name] = docs.collect()
        assert name == "packing" or set(COLUMNS.split()[::2]) <= set(docs.columns)

    good = {r.doc_id for r in results["quality classifier"]}
    assert {*range(120), 300, 301, 302, 303, None} <= good and not good & set(range(200, 260))

    cut = {r.doc_id: r for r in results["line dedup"]}
    assert len(results["line dedup"]) == len(results["quality classifier"])
    assert prose(5000, 80) in cut[300].text and prose(5000, 80)[100:400] not in cut[301].text
    assert cut[301].text.startswith(prose(301, 60)) and cut[302].text == cut[303].text == ""
    assert all(r.n_chars == len(r.text) for r in cut.values() if r.text is not None)

    kept = {r.doc_id: r.text for r in results["near duplicates"]}
    assert {*range(120), 300, 301, None} <= set(kept) and max(Counter(kept.values()).values()) == 1

    copies = Counter(r.doc_id for r in results["source mix"])
    assert set(copies) <= set(kept) and max(n for i, n in copies.items() if i != 3) <= 2

    packed = Counter()
    for piece in results["packing"]:
        packed[piece.doc_id] += piece.length
    totals = {r.doc_id: r.doc_tokens for r in results["packing"]}
    assert packed == {i: n * totals[i] for i, n in copies.items()}


def test_an_empty_corpus_gives_no_sequences(spark, scratch_dir):
    write_corpus(spark, scratch_dir, empty=True)
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
