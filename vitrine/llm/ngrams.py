"""Hashed n-gram features of texts and linear models over them."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 18  # 262,144 weights per family of n-grams
_SPREAD = np.uint32(0x9E3779B1)


def word_ngrams(data: bytes, most: int = 2) -> list[np.ndarray]:
    """Hashed word n-grams of lengths 1 to `most`, one array each; a word said twice in a row is one n-gram for all words."""
    words = data.split()
    one = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    found, grams = [one], one
    for n in range(2, most + 1):
        grams = np.where(one[n - 1 :] == one[n - 2 : -1], np.uint32(1), grams[:-1] * _SPREAD + one[n - 1 :])
        found.append(grams)
    return [(g * _SPREAD) >> np.uint32(32 - BITS) for g in found]


def character_ngrams(data: bytes, n: int = 4) -> np.ndarray:
    """Hashed n-grams of UTF-8 bytes, n up to 4."""
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    size = max(0, len(raw) - n + 1)
    grams = np.zeros(size, np.uint32)
    for k in range(n):
        grams |= raw[k : k + size] << np.uint32(8 * k)
    return (grams * _SPREAD) >> np.uint32(32 - BITS)


@dataclass
class LinearModel:
    """score = sigmoid(scale * margin + shift); the margin averages the weights of each family's n-grams."""

    weights: np.ndarray  # families x 2**BITS
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def margin(self, families: list[np.ndarray]) -> float:
        return self.bias + sum(float(w[f].mean()) for w, f in zip(self.weights, families) if len(f))

    def score(self, families: list[np.ndarray]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.scale * self.margin(families) + self.shift, -30, 30))))

    def packed(self) -> bytes:
        return np.array([self.bias, self.scale, self.shift], "<f4").tobytes() + self.weights.astype("<f4").tobytes()

    @classmethod
    def unpacked(cls, data: bytes) -> "LinearModel":
        bias, scale, shift = np.frombuffer(data, "<f4", 3).tolist()
        return cls(np.frombuffer(data, "<f4", offset=12).reshape(-1, 1 << BITS), bias, scale, shift)


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int, seed: int) -> DataFrame:
    """(text, label): at most `most_rows` documents with a label of 0 or 1, drawn by a seeded hash of doc_id.

    The bound is on the rows a model learns from; every document is scored.
    """
    drawn = (
        labels.where("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most_rows).select("doc_id", "label")
    )
    return docs.select("doc_id", "text").join(drawn, "doc_id").orderBy("doc_id", "text").limit(most_rows).select("text", "label")
