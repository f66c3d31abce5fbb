"""Quality scores from hashed word n-grams: logistic regression trained with follow-the-regularised-leader updates.

The model learns from a bounded sample of labelled documents in one task; all
documents are then scored where they lie, each as a sparse dot product.
"""

from __future__ import annotations

import pandas as pd
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.ngrams import BITS, LinearModel, labelled_sample, word_ngrams

ALPHA, BETA, L1, L2 = 0.5, 0.01, 0.0005, 0.0
PASSES = 4
SCALE = 20.0


def _families(text: str | None) -> list[np.ndarray]:
    return word_ngrams((text or "").encode("utf-8", "replace"))


class FollowTheLeader:
    """FTRL-proximal logistic regression over sparse rows."""

    def __init__(self, size: int):
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) > L1, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        sigma = (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / ALPHA
        self.z[at] += g - sigma * w
        self.n[at] += g * g


def train(texts: list[str | None], labels: list[int]) -> LinearModel:
    """Fit on the given documents, in the order given; an empty sample gives a score of 0.5 for all."""
    size = 1 << BITS
    rows = []
    for text in texts:
        at, values = [np.array([2 * size])], [np.ones(1)]  # the bias
        for k, family in enumerate(_families(text)):
            if len(family):
                found, counts = np.unique(family, return_counts=True)
                at.append(found.astype(np.int64) + k * size)
                values.append(counts * (SCALE / len(family)))
        rows.append((np.concatenate(at), np.concatenate(values)))
    learner = FollowTheLeader(2 * size + 1)
    for _ in range(PASSES):
        for (at, values), label in zip(rows, labels):
            learner.learn(at, values, label)
    w = learner.weights(slice(None))
    return LinearModel((w[:-1] * SCALE).reshape(2, size), float(w[-1]))


def fit(docs: DataFrame, labels: DataFrame, most_rows: int, seed: int) -> LinearModel:
    """Train on at most `most_rows` labelled documents; `labels` has (doc_id, label)."""

    def learn(sample: pd.DataFrame) -> pd.DataFrame:
        shuffled = sample.sample(frac=1, random_state=seed)
        return pd.DataFrame({"model": [train(shuffled["text"].tolist(), shuffled["label"].tolist()).packed()]})

    sample = labelled_sample(docs, labels, most_rows, seed)
    found = sample.withColumn("fit", F.lit(0)).groupBy("fit").applyInPandas(learn, "model binary").collect()
    return LinearModel.unpacked(bytes(found[0][0])) if found else train([], [])


def scored(docs: DataFrame, model: LinearModel) -> DataFrame:
    """`docs` with `score`, the probability of label 1; null and empty texts get the score of no evidence."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a few MB, whatever the corpus

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.score(_families(t)) for t in texts], dtype="float64")

    return docs.withColumn("score", score("text"))
