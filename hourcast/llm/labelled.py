"""Bounded labelled samples for classifiers, and the calibration they share."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Sample:
    """Texts with 0/1 labels and weights that restore the classes' shares; two halves, for fitting and calibration."""

    def __init__(self, texts: list[bytes], labels: np.ndarray, weights: np.ndarray):
        self.texts, self.labels, self.weights = texts, labels, weights

    def halves(self) -> tuple[Sample, Sample]:
        return self._part(0), self._part(1)

    def _part(self, k: int) -> Sample:
        return Sample(self.texts[k::2], self.labels[k::2], self.weights[k::2])

    def of(self, label: int) -> list[bytes]:
        return [x for x, y in zip(self.texts, self.labels) if y == label]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: dict[int, int]) -> Sample:
    """Up to ``per_class[c]`` documents of each class c of ``labels`` (doc_id, ``label``), chosen by a hash of doc_id.

    Labels other than 0 and 1, null ids and null texts are left out.  Of rows that
    repeat a doc_id one label, the smallest, and one text count.
    """
    own = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    own = own.groupBy("doc_id").agg(F.min("label").alias("label"))
    counts = {r["label"]: r["count"] for r in own.groupBy("label").count().collect()}
    chosen = None
    for value in sorted(counts):
        part = own.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class[value])
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        return Sample([], np.array([]), np.array([]))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    found = {r["doc_id"]: (r["text"].encode(), r["label"]) for r in rows.join(F.broadcast(chosen), "doc_id").collect()}
    texts, values = zip(*(found[k] for k in sorted(found, key=lambda k: (zlib.crc32(b"%d" % k), k)))) if found else ((), ())
    values = np.array(values, float)
    sizes = {v: max(1, int((values == v).sum())) for v in counts}
    return Sample(list(texts), values, np.array([counts[v] / sizes[v] for v in values]))


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weighted logistic regression by Newton steps: the intercept, then a coefficient for each column of ``x``."""
    weights = weights / weights.sum()
    mean, spread = weights @ x, np.sqrt(weights @ (x - weights @ x) ** 2) + 1e-9
    z = np.c_[np.ones(len(x)), (x - mean) / spread]
    ridge = np.r_[1e-9, np.full(x.shape[1], penalty)]
    w = np.zeros(z.shape[1])
    for _ in range(50):
        p = sigmoid(z @ w)
        step = np.linalg.solve((z * (weights * p * (1 - p))[:, None]).T @ z + np.diag(ridge), z.T @ (weights * (p - y)) + ridge * w)
        w -= np.clip(step, -2, 2)
    slopes = w[1:] / spread
    return np.r_[w[0] - slopes @ mean, slopes]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
