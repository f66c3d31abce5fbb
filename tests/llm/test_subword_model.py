"""The subword model against brute force: all segmentations, exact counts, and held-out texts."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import made_up
from vitrine.llm import subword_model


def test_lattice_adds_up_all_segmentations():
    pieces = [b" a", b" ab", b"b", b"ab", b"aba", b"\xc3\xa9"] + [bytes([c]) for c in range(256)]
    weights = {p: (n % 7 + 1) / 1_200 for n, p in enumerate(dict.fromkeys(pieces))}

    def total(word):
        return 1.0 if not word else sum(w * total(word[len(p):]) for p, w in weights.items() if word.startswith(p))

    words = [b" a", b" ab", b" ababab", b" \xc3\xa9ab", b"", b" zz\xff", b" abab"] * 3
    found = subword_model.Lattice(weights)(words)
    assert np.allclose(found, [math.log(total(w)) for w in words])
    assert np.isfinite(subword_model.Lattice(weights)([b" " + b"ab" * 20_000])).all()  # far below the smallest number


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_and_base_scores_are_exact(spark, rows, model_file, monkeypatch):
    monkeypatch.setattr(subword_model, "LANGUAGES", 2)
    rng = random.Random(4)
    rows = [(k, t, rng.choice(["en", "de", "é", None]), s, n) for k, t, _, s, n in rows] + [(None, "no id", "en", None, 5)]
    docs = spark.createDataFrame(rows, made_up.SCHEMA).selectExpr("*", "1 as n", "'x' as word", "2 as block").repartition(3)
    found, tokens = subword_model.scored(docs, F.col("doc_id") % 4 != 0, model_file)
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or "")) + [None] for k, t, *_ in rows}
    counts = Counter(w for k, ws in words.items() if k is not None and k % 4 for w in ws)
    total = sum(counts.values())
    assert tokens == total
    found = found.collect()
    assert len(found) == len(rows)
    for r in found:
        ws = words[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(ws), sum(w in counts for w in ws))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), rel_tol=1e-9)
        assert r.score < 0 and math.isfinite(r.score)


def test_real_words_are_likelier_than_shuffled_letters(spark, sf001, model_file):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("text is not null").select("doc_id", "text", "lang")
    rng = random.Random(8)
    shuffled = F.udf(lambda t: " ".join("".join(rng.sample(w, len(w))) for w in t.split()))
    held_out = docs.where("doc_id % 5 = 0")
    both = docs.unionByName(held_out.withColumn("text", shuffled("text")).withColumn("doc_id", -1 - F.col("doc_id")))
    scores = {r.doc_id: r.score for r in subword_model.scored(both, (F.col("doc_id") % 5 != 0) & (F.col("doc_id") >= 0), model_file)[0].collect()}
    pairs = [(scores[k], scores[-1 - k]) for k in scores if k >= 0 and k % 5 == 0]
    assert len(pairs) > 20 and sum(a > b for a, b in pairs) >= 0.95 * len(pairs)


def test_no_documents_and_no_training(spark, model_file):
    empty = spark.createDataFrame([], made_up.SCHEMA)
    assert subword_model.scored(empty, F.lit(True), model_file)[0].count() == 0
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    found, tokens = subword_model.scored(docs, F.lit(False), model_file)
    assert tokens == 0 and sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in found.collect()) == [(1, 3, 0, 0.0), (2, 1, 0, 0.0)]
