"""Toxicity scores for whole texts, learned from labelled documents.

A recurrent network (see ``recurrent``) scores all overlapping windows of a
text.  What the windows say together, the highest, the average and in between,
becomes one chance by a logistic model that is fitted on labelled documents
the network hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.llm.recurrent import WINDOW, Classifier, Scorer, inputs, train

#: Words between the starts of two windows.
_STEP = WINDOW // 2
#: Windows of one labelled document that the network learns from at most.
_STRETCHES = 8
#: Words that are scored together at most, unless one text alone has more.
_TOGETHER = 60_000


def _signs(weights: dict[str, np.ndarray], others: list[str]):
    """Scores batches whose last column is the text: the columns before it, and three numbers for each text, null without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(Classifier(weights))
        for batch in batches:
            texts, held, at = [], 0, 0
            for i in range(len(batch) + 1):
                words = inputs(batch.column(len(others))[i].as_py()) if i < len(batch) else []
                if texts and (i == len(batch) or held + len(words) > _TOGETHER):
                    found = [[float(o.max()), float(o.mean()), float(o.max() + np.log(np.exp(o - o.max()).mean()))] if len(o) else None
                             for o in scorer.odds(texts, _STEP)]
                    part = batch.slice(at, len(texts))
                    yield pa.record_batch([*part.columns[:len(others)], pa.array(found, pa.list_(pa.float64()))], [*others, "signs"])
                    texts, held, at = [], 0, i
                texts.append(words)
                held += len(words)

    return run


def _signed(docs: DataFrame, weights: dict[str, np.ndarray], others: list[str]) -> DataFrame:
    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in others)
    return docs.select(*others, "text").mapInArrow(_signs(weights, others), f"{kinds}, signs array<double>")


def _fitted(signs: np.ndarray, labels: np.ndarray) -> list[float]:
    """Weights of a logistic model, the constant last, by Newton's method with a small penalty."""
    x, w = np.column_stack([signs, np.ones(len(signs))]), np.zeros(signs.shape[1] + 1)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w = w - np.linalg.solve(bend, x.T @ (chance - labels) + 0.1 * w)
    return w.tolist()


def learn(docs: DataFrame, labels: DataFrame, examples: int = 4000, steps: int = 600) -> tuple[dict[str, np.ndarray], list[float]]:
    """A model of ``labels(doc_id, toxic)``, 0 or 1, for the texts of ``docs(doc_id, text)``.

    The network learns in ``steps`` batches from at most ``examples`` windows,
    half of them of toxic documents; up to 8 are of one document if there are
    few.  At most ``examples`` other documents, in their natural shares, make
    the logistic model.  Both samples go by a hash of the id.  No more than these
    bounded samples reaches the driver.
    """
    docs = docs.select("doc_id", "text")
    marked = labels.where("toxic IN (0, 1)").select("doc_id", "toxic", F.xxhash64("doc_id").alias("h"))
    drawn = lambda rows, n: rows.orderBy("h", "doc_id").limit(n)
    half = examples // 2
    chosen = [drawn(marked.where(f"h % 4 <> 0 AND toxic = {label}"), half) for label in (0, 1)]
    each = [max(1, min(_STRETCHES, half // max(1, rows.count()))) for rows in chosen]
    marks = chosen[0].withColumn("k", F.lit(each[0])).union(chosen[1].withColumn("k", F.lit(each[1])))
    # Evenly spread over the text, from a place that depends on the id.
    start = lambda i: F.floor((i + F.pmod("h", F.lit(997)) / 997) / F.col("k") * F.greatest(F.size("w") - WINDOW + 1, F.lit(1))).cast("int") + 1
    stretches = F.transform(F.sequence(F.lit(0), F.col("k") - 1), lambda i: F.array_join(F.slice("w", start(i), WINDOW), " "))
    seen = (docs.join(F.broadcast(marks), "doc_id").withColumn("w", F.split(F.trim("text"), r"\s+"))
            .select("toxic", "h", F.explode(stretches).alias("text")).limit(examples).collect())
    seen.sort(key=lambda r: (r["h"], r["text"]))
    weights = train([inputs(r["text"])[:WINDOW] for r in seen], np.array([r["toxic"] for r in seen]), steps).weights
    others = docs.join(F.broadcast(drawn(marked.where("h % 4 = 0"), examples)), "doc_id").limit(examples)
    signs = [r for r in _signed(others, weights, ["toxic"]).collect() if r["signs"]]
    if not signs:
        return weights, [0.0, 0.0, 1.0, 0.0]
    return weights, _fitted(np.array([r["signs"] for r in signs]), np.array([r["toxic"] for r in signs]))


def score_toxicity(docs: DataFrame, model: tuple[dict[str, np.ndarray], list[float]]) -> DataFrame:
    """``(doc_id, score)``, one row for each row of ``docs(doc_id, text)``: how likely the text is toxic.

    Every window of the whole text counts.  Texts without words, and missing
    ones, score 0.
    """
    weights, (*shares, constant) = model
    sign = F.lit(constant) + sum(F.col("signs")[i] * w for i, w in enumerate(shares))
    return _signed(docs, weights, ["doc_id"]).select("doc_id", F.coalesce(1 / (1 + F.exp(-sign)), F.lit(0.0)).alias("score"))
