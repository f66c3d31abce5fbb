"""Quality rules: plain counts of a text, and a calibrated n-gram model judged against fixed thresholds.

The model is a logistic regression over hashed word and character n-grams,
trained on a bounded sample of labelled rows.  A part of the sample is held back
to calibrate its scores into probabilities.  Texts are scored in Arrow batches.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.ngrams import BITS, LinearModel, character_ngrams, labelled_sample, word_ngrams
from vitrine.llm.tables import free_name

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# A text is dropped only if it is probably poor.
KEEP_PROBABILITY = 0.4

STEPS, RATE, DECAY, SCALE = 12, 0.5, 1e-6, 20.0
HELD_BACK = 5  # one row in so many calibrates

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of `REPEAT_WINDOW` words found twice or more in the text."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    windows = [joined[a : b - 1] for a, b in zip([0, *ends], ends[REPEAT_WINDOW - 1 :])]
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    again = np.fromiter((times[w] > 1 for w in windows), np.int64, len(windows))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[: len(windows)] += again
    edges[REPEAT_WINDOW : REPEAT_WINDOW + len(windows)] -= again
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _families(text: str | None) -> list[np.ndarray]:
    data = (text or "").encode("utf-8", "replace")
    return [*word_ngrams(data), character_ngrams(data)]


def train(texts: list[str | None], labels: list[int]) -> LinearModel:
    """Fit by adaptive gradient steps and calibrate on every fifth row; few or one-sided rows give 0.5 for all."""
    size = 1 << BITS
    if len(set(labels)) < 2 or len(labels) < 2 * HELD_BACK:
        return LinearModel(np.zeros((3, size)), 0.0)
    rows = []
    for text in texts:
        at, values = [np.array([3 * size])], [np.ones(1)]
        for k, family in enumerate(_families(text)):
            if len(family):
                found, counts = np.unique(family, return_counts=True)
                at.append(found.astype(np.int64) + k * size)
                values.append(counts * (SCALE / len(family)))
        rows.append((np.concatenate(at), np.concatenate(values)))
    weights, seen = np.zeros(3 * size + 1), np.full(3 * size + 1, 1e-4)
    learnt = [k for k in range(len(rows)) if k % HELD_BACK]
    for _ in range(STEPS):
        for k in learnt:
            at, values = rows[k]
            slope = (1 / (1 + np.exp(-np.clip(weights[at] @ values, -30, 30))) - labels[k]) * values + DECAY * weights[at]
            seen[at] += slope * slope
            weights[at] -= RATE * slope / np.sqrt(seen[at])
    held = range(0, len(rows), HELD_BACK)
    margins = np.array([weights[rows[k][0]] @ rows[k][1] for k in held])
    truth = np.array([labels[k] for k in held], dtype=np.float64)
    scale, shift = _calibrated(margins, truth)
    return LinearModel((weights[:-1] * SCALE).reshape(3, size), float(weights[-1]), scale, shift)


def _calibrated(margins: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn margins into probabilities (Platt), by Newton steps with smoothed labels."""
    ones = truth.sum()
    smooth = np.where(truth > 0, (ones + 1) / (ones + 2), 1 / (len(truth) - ones + 2))
    spread = max(float(np.abs(margins).mean()), 1e-6)
    x = np.stack([margins / spread, np.ones_like(margins)], axis=1)
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (p - smooth) + 1e-3 * fit
        fit -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), slope).clip(-2, 2)
    return float(max(fit[0], 0.0) / spread), float(fit[1])


def fit(docs: DataFrame, labels: DataFrame, most_rows: int, seed: int) -> LinearModel:
    """Train on at most `most_rows` labelled documents; `labels` has (doc_id, label)."""

    def learn(sample: pd.DataFrame) -> pd.DataFrame:
        shuffled = sample.sample(frac=1, random_state=seed)
        return pd.DataFrame({"model": [train(shuffled["text"].tolist(), shuffled["label"].tolist()).packed()]})

    sample = labelled_sample(docs, labels, most_rows, seed)
    found = sample.withColumn("fit", F.lit(0)).groupBy("fit").applyInPandas(learn, "model binary").collect()
    return LinearModel.unpacked(bytes(found[0][0])) if found else train([], [])


def judged(docs: DataFrame, model: LinearModel, text: str = "text", name: str = "quality") -> DataFrame:
    """`docs` with a struct called `name`: the counts of `COUNTS`, `base_failed`, `probability` and `kept`.

    A text with fewer than 20 words, or with over 30 % repeated words, fails; null
    counts as no words.  Others are kept if the model gives them `KEEP_PROBABILITY`.
    Repeated rows get equal verdicts.  The struct replaces a column of its name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"{COUNTS}, base_failed boolean, probability double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            counts = text_counts(t)
            failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEAT_PERCENT * counts[0]
            p = sent.value.score(_families(t))
            out.append((*counts, failed, p, not failed and p >= KEEP_PROBABILITY))
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "probability", "kept"]
        return pd.DataFrame(out, columns=names)

    return docs.withColumn(name, judge(F.col(text)))


def kept_documents(docs: DataFrame, model: LinearModel) -> DataFrame:
    """The rows of `docs` that :func:`judged` keeps, with all their columns as they are."""
    verdict = free_name(docs, "verdict")
    return judged(docs, model, name=verdict).where(F.col(verdict)["kept"]).drop(verdict)
