"""A quality classifier: naive Bayes features under a linear support vector machine.

A text is the set of its character trigrams, hashed to ``FEATURES`` numbers; word bigrams
that repeat one word share a few numbers, by how common they are in the text. Each feature
is scaled by the log ratio of its frequencies in good and in bad labelled
texts, texts are scaled to unit length, and a linear hinge-loss model is fitted by dual
coordinate descent. A logistic curve, fitted on texts that the model has not seen, turns
margins into scores. The shorter a text, the nearer its score is to the share of good labels.

The frequencies are counted over all labelled rows. The hinge-loss model is fitted on
at most about ``sample_rows`` of them, chosen by a hash of the id, in one task.

Defined results: a null or empty text has no features and gets the share of good labels as
its score; rows without a label or an id don't teach; without labels of both classes
every text scores 0.5; repeated rows score alike; only the text enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.session import new_work_dir

FEATURES = 1 << 16
#: Shares of repeated words from which a text has the last feature, the one before it, and so on.
REPEATS = (0.8, 0.4, 0.2, 0.1)
#: Characters of text that weigh as much as the share of good labels.
PRIOR_CHARS = 40
#: Documents with at least this score count as good.
GOOD_SCORE = 0.7


def trigram_features(text: str | None) -> np.ndarray:
    """Sorted distinct feature numbers of a text."""
    text = text or ""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if len(codes) < 3:
        return np.empty(0, dtype=np.uint16)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA6B) + codes[2:]
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE35)
    seen = np.zeros(FEATURES, dtype=bool)
    seen[mixed >> np.uint32(16)] = True
    words = text.split()
    repeated = sum(map(eq, words, words[1:])) / max(1, len(words) - 1)
    seen[-len(REPEATS) :] = [repeated >= share for share in reversed(REPEATS)]
    return np.flatnonzero(seen).astype(np.uint16)


@dataclass(frozen=True)
class QualityModel:
    """``weights`` and ``lengths`` per feature, the constant, the logistic curve and the share of good labels."""

    weights: np.ndarray
    lengths: np.ndarray
    constant: float
    slope: float
    shift: float
    prior: float

    def margin(self, features: np.ndarray) -> float:
        if not len(features):
            return self.constant
        return float(self.weights[features].sum() / max(np.sqrt(self.lengths[features].sum()), 1e-9)) + self.constant

    def score(self, text: str | None) -> float:
        own = 1 / (1 + np.exp(-np.clip(self.slope * self.margin(trigram_features(text)) + self.shift, -30, 30)))
        chars = len(text or "")
        return float((chars * own + PRIOR_CHARS * self.prior) / (chars + PRIOR_CHARS))


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float, rounds: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the L1-loss linear support vector machine over unit-length rows."""
    model, constant = np.zeros(FEATURES), 0.0
    dual = np.zeros(len(rows))
    values = [ratios[r] / max(np.linalg.norm(ratios[r]), 1e-9) for r in rows]
    order, draw = np.arange(len(rows)), np.random.default_rng(0)
    for _ in range(rounds):
        draw.shuffle(order)
        for i in order:
            slope = signs[i] * (model[rows[i]] @ values[i] + constant) - 1
            new = min(max(dual[i] - slope / 2, 0.0), cost)  # the row's squared length with the constant is 2
            change = (new - dual[i]) * signs[i]
            if change:
                model[rows[i]] += change * values[i]
                constant += change
                dual[i] = new
    return model, constant


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the margins, by Newton's method."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta - np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (beta - (1.0, 0.0)))
    return float(max(beta[0], 1e-3)), float(beta[1])


def train(
    spark: SparkSession,
    labelled: DataFrame,
    *,
    sample_rows: int = 12_000,
    cost: float = 1.0,
    rounds: int = 10,
) -> QualityModel:
    """Fit the model on (id, text, label) rows with labels 0 and 1.

    The labelled texts are read once; their counts and the sample's features are written
    to the checkpoint folder.
    """
    labelled = labelled.where("id is not null and text is not null and label in (0, 1)")
    share = min(1.0, sample_rows / max(1, labelled.select("id", "label").count()))
    picked = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(1 << 20)) < int(share * (1 << 20))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, FEATURES), dtype=np.int64)
        for frame in frames:
            kept = []
            for row in frame.itertuples(index=False):
                features = trigram_features(row.text)
                counts[row.label, features] += 1
                if row.picked:
                    kept.append((row.id, row.label, features.tobytes()))
            out = pd.DataFrame(kept, columns=["id", "label", "features"])
            yield out.assign(feature=None, bad=None, good=None)
        seen = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"feature": seen, "bad": counts[0, seen], "good": counts[1, seen]}).assign(id=None, label=None, features=None)

    schema = "id string, label int, features binary, feature int, bad long, good long"
    out = new_work_dir(spark, "quality-model")
    rows = labelled.select(F.col("id").cast("string").alias("id"), "text", F.col("label").cast("int").alias("label"), picked.alias("picked"))
    rows.mapInPandas(count, schema).write.parquet(out)
    written = spark.read.schema(schema).parquet(out)
    totals = written.where("feature is not null").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    counts = np.ones((2, FEATURES))
    counts[0, totals["feature"]] += totals["bad"]
    counts[1, totals["feature"]] += totals["good"]
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat([*frames, pd.DataFrame(columns=["id", "label", "features"])]).sort_values(["id", "label"])
        texts = [np.frombuffer(f, dtype=np.uint16) for f in sample["features"]]
        good = sample["label"].to_numpy(dtype=int) == 1
        model = QualityModel(np.zeros(FEATURES), np.ones(FEATURES), 0.0, 1.0, 0.0, 0.5)
        if good.any() and not good.all():
            unseen = np.arange(len(texts)) % 5 == 4
            weights, constant = fit_hinge([t for t, u in zip(texts, unseen) if not u], np.where(good[~unseen], 1.0, -1.0), ratios, cost, rounds)
            model = QualityModel(weights * ratios, ratios**2, constant, 1.0, 0.0, float(good.mean()))
            if unseen.any():
                margins = np.array([model.margin(t) for t, u in zip(texts, unseen) if u])
                slope, shift = fit_curve(margins, good[unseen])
                model = replace(model, slope=slope, shift=shift)
        numbers = [model.constant, model.slope, model.shift, model.prior]
        yield pd.DataFrame({"model": [np.concatenate([model.weights, model.lengths, numbers]).tobytes()]})

    sample = written.where("features is not null").select("id", "label", "features").repartition(1)
    fitted = np.frombuffer(sample.mapInPandas(fit, "model binary").first()["model"])
    return QualityModel(fitted[:FEATURES], fitted[FEATURES:-4], *map(float, fitted[-4:]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of a text column, 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return score(text)


def is_held_out(id_col: Column) -> Column:
    """A fixed quarter of all ids, kept from training to measure accuracy."""
    return F.crc32(id_col.cast("string")) % 4 == 2


def train_on_labels(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the model on documents (doc_id, text) and their labels (doc_id, quality), without the held-out ids."""
    marks = labels.where(~is_held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    # Labels grow with the corpus, so they are matched by a shuffle at every size.
    return train(spark, texts.join(marks.where("label is not null").hint("merge"), "id"))
