"""Probability of whole texts under a unigram model over an existing subword vocabulary.

A word can be put together from vocabulary pieces in many ways.  All of them
count: a forward recursion in log space adds up the probabilities of every
segmentation, so a word never seen before gets a probability too.  Words of the
training texts are pieces of their own, weighted by how often they occur.

A text is scored under each language of the training texts and the results are
added up, weighted by how common the languages are.  Repeated words are likelier
within a text than across texts; an urn that returns every drawn word twice
models this.  After each word a text ends with a fixed probability.

Word counts cover the whole corpus and stay distributed: each block of texts
looks up only its own words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import saved
from vitrine.llm.text_blocks import Places, by_block, packed, text_blocks, unpacked
from vitrine.plans.inputs import work_path

URN = 2_000.0  # words that the urn holds at first; fewer make repeats likelier
GENERAL = 0.1  # share of the all-language counts in each language's word probabilities
LANGUAGES = 32  # the most common languages have counts of their own, the others share one
WORDS_AT_ONCE = 20_000

STORED = "block long, doc_id long, learned boolean, n_words long, words binary, place int, word string, lang string, n long"
SCORED = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


class Lattice:
    """Log probability of words over all their segmentations into pieces."""

    def __init__(self, weights: dict[bytes, float]):
        """`weights` of all pieces, single bytes among them, sum to 1."""
        steps, ends = [np.full(256, -1, np.int32)], [-np.inf]
        for piece, weight in weights.items():
            node = 0
            for byte in piece:
                if steps[node][byte] < 0:
                    steps[node][byte] = len(steps)
                    steps.append(np.full(256, -1, np.int32))
                    ends.append(-np.inf)
                node = steps[node][byte]
            ends[node] = np.logaddexp(ends[node], np.log(weight))
        self.steps, self.ends, self.longest = np.array(steps), np.array(ends), max(map(len, weights))

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word; words of similar length are worked on together."""
        order = np.argsort([-len(w) for w in words], kind="stable")
        out = np.zeros(len(words))
        low = 0
        while low < len(order):
            each = max(1, min(WORDS_AT_ONCE, (WORDS_AT_ONCE * 16) // max(1, len(words[order[low]]))))
            part = order[low : low + each]
            out[part] = self._forward([words[i] for i in part])
            low += each
        return out

    def _forward(self, words: list[bytes]) -> np.ndarray:
        """Words must descend by length."""
        sizes = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        first = np.cumsum(sizes) - sizes
        most = int(sizes[0]) if len(sizes) else 0
        reach = np.full((most + self.longest + 1, len(words)), -np.inf)  # row j: log probability of the first j bytes
        reach[0] = 0.0
        active = len(words)
        for j in range(most):  # from each place, pieces carry the probability so far to where they end
            while active and sizes[active - 1] <= j:
                active -= 1
            alive = np.flatnonzero(reach[j, :active] > -np.inf)
            node = np.zeros(len(alive), np.int32)
            for k in range(j, min(most, j + self.longest)):
                inside = sizes[alive] > k
                alive, node = alive[inside], node[inside]
                node = self.steps[node, data[first[alive] + k]]
                found = node >= 0
                alive, node = alive[found], node[found]
                if not len(alive):
                    break
                weight = self.ends[node]
                ending = weight > -np.inf
                at = alive[ending]
                reach[k + 1, at] = np.logaddexp(reach[k + 1, at], reach[j, at] + weight[ending])
        return reach[sizes, np.arange(len(words))]


def vocabulary(model_file: str) -> tuple[object, list[bytes]]:
    """A SentencePiece model and the bytes of each of its pieces (empty for control pieces)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = []
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            pieces.append(bytes([int(text[3:5], 16)]))
        else:
            pieces.append(b"" if model.is_control(i) or model.is_unknown(i) else text.replace("▁", " ").encode())
    return model, pieces


def piece_weights(words: DataFrame, model_file: str) -> dict[bytes, float]:
    """Share of each vocabulary piece in the tokenizer's split of all different words; every piece gets some.

    The vocabulary file scores its pieces by merge rank, which says nothing about probabilities.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, pieces = vocabulary(model_file)
        counts = np.zeros(len(pieces), np.int64)
        for batch in batches:
            found = model.encode(batch.column(0).to_pylist(), num_threads=1)
            counts += np.bincount(np.concatenate([np.array(f, np.int64) for f in found] or [np.zeros(0, np.int64)]), minlength=len(pieces))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "n"])

    counted = words.select("word").mapInArrow(split, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    counts = dict(counted.collect())  # at most a row for each piece of the vocabulary
    weights: dict[bytes, float] = {}
    for i, piece in enumerate(vocabulary(model_file)[1]):
        if piece:
            weights[piece] = weights.get(piece, 0.0) + counts.get(i, 0) + 0.1
    total = sum(weights.values())
    return {piece: weight / total for piece, weight in weights.items()}


def scored(docs: DataFrame, learned: Column, model_file: str) -> tuple[DataFrame, int]:
    """Log10 probability of every whole text, and the number of training tokens.

    The model learns from the rows where `learned` holds (null: no); each text ends with one end token.  Words are split
    at ASCII white space and lower-cased from A to Z.  `base_score` is what a word-count model with one added to every
    count gives, `n_known` counts tokens that the training texts have.  A null text counts as empty; each row gives one
    row, repeated rows and null ids too; without training texts all words rest on the vocabulary.  Columns read: doc_id,
    text, lang, and those of `learned`.
    """
    spark = docs.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in text_blocks(batches):
            places = Places()
            languages = rows.column("lang").to_pylist()
            training = rows.column("learned").to_pylist()
            texts = [np.array(list(map(places.__getitem__, (t.as_py() or "").encode().lower().split())), np.int64) for t in rows.column("text")]
            yield _stored(
                block=[number] * len(texts), doc_id=rows.column("doc_id").combine_chunks(), learned=training,
                n_words=[len(t) for t in texts], words=[packed(t) for t in texts], lang=languages,
            )
            words = pa.array([w.decode() for w in places], pa.string())
            seen = np.zeros(len(places), bool)
            of_training = sorted(((lang or "", lang is None, k) for k, lang in enumerate(languages) if training[k]))
            for (lang, missing), group in groupby(of_training, lambda x: x[:2]):
                counts = np.bincount(np.concatenate([texts[k] for *_, k in group]), minlength=len(places))
                at = np.flatnonzero(counts)
                yield _stored(block=[number] * len(at), place=np.where(seen[at], -1, at), word=words.take(pa.array(at)),
                              lang=[None if missing else lang] * len(at), n=counts[at])
                seen[at] = True
            at = np.flatnonzero(~seen)
            yield _stored(block=[number] * len(at), place=at, word=words.take(pa.array(at)), n=np.zeros(len(at), np.int64))

    path = work_path(spark, "subword-model")
    docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"), F.coalesce(learned, F.lit(False)).alias("learned")).mapInArrow(
        read, STORED
    ).write.parquet(path)
    texts, counted, listed = (spark.read.schema(STORED).parquet(path) for _ in range(3))
    texts = texts.where("n_words is not null")

    per_language = texts.where("learned").groupBy("lang").agg(F.count(F.lit(1)).alias("texts"), F.sum("n_words").alias("words"))
    common = per_language.orderBy(F.desc("words"), "lang").limit(LANGUAGES - 1).collect()
    all_texts, all_words = per_language.agg(F.coalesce(F.sum("texts"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    named = [r for r in common if r["lang"] is not None]
    rest = all_texts - sum(r["texts"] for r in named), all_words - sum(r["words"] for r in named)
    sizes = np.array([(r["texts"], r["words"]) for r in named] + [rest], float)
    is_named = [F.col("lang") == F.lit(r["lang"]) for r in named]
    other = ~F.coalesce(F.col("lang").isin([r["lang"] for r in named]), F.lit(False))
    of_language = [F.sum(F.when(which, F.col("n")).otherwise(0)).alias(f"n{k}") for k, which in enumerate([*is_named, other])]

    words = saved(counted.where("word is not null").groupBy("word").agg(F.sum("n").alias("n"), *of_language))
    known = words.where("n > 0")
    different = known.count()
    weights = spark.sparkContext.broadcast(piece_weights(known, model_file))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(weights.value)
        for batch in batches:
            found = lattice([b" " + w.encode() for w in batch.column(0).to_pylist()])
            yield batch.append_column("spelled", pa.array(found))

    spelled = words.mapInArrow(spell, ", ".join(f"{c} {t}" for c, t in words.dtypes) + ", spelled double")
    values = listed.where("place >= 0").select("block", "place", "word").join(spelled, "word").drop("word")

    n_tokens = all_words + all_texts
    n_different = different + (all_texts > 0)
    end = (all_texts + 1) / (n_tokens + 2)
    shares = np.log((sizes[:, 0] + 1e-9) / (sizes[:, 0] + 1e-9).sum())

    def judge(texts: pa.Table, values: pa.Table) -> pa.Table:
        place = values.column("place").to_numpy()
        count = np.zeros(len(place))
        count[place] = values.column("n").to_numpy()
        plain = np.log10((count + 1) / (n_tokens + n_different + 1))
        general = np.zeros(len(place))
        general[place] = np.exp(values.column("spelled").to_numpy())
        general = (count + (different + 1) * general) / (all_words + different + 1)
        of_language = np.zeros((len(sizes), len(place)))
        for k, (_, size) in enumerate(sizes):
            of_language[k, place] = values.column(f"n{k}").to_numpy() / size if size else 0.0
        size = np.where(sizes[:, 1:] > 0, GENERAL, 1.0)
        urn = URN * np.maximum((1 - size) * of_language + size * general, 1e-300)
        out = []
        for data, n_words in zip(texts.column("words").to_pylist(), texts.column("n_words").to_pylist()):
            places, times = unpacked(data)
            drawn = np.log(urn[:, places]).sum(axis=1)
            many = times > 1
            if many.any():  # the second, third, ... time that a word is drawn
                again = np.repeat(places[many], times[many] - 1)
                turn = np.arange(len(again)) - np.repeat(np.cumsum(times[many] - 1) - (times[many] - 1), times[many] - 1) + 1
                drawn += np.log(urn[:, again] + turn).sum(axis=1)
            drawn += shares - np.log(URN + np.arange(n_words)).sum()
            top = drawn.max()
            score = (top + np.log(np.exp(drawn - top).sum()) + n_words * np.log1p(-end) + np.log(end)) / np.log(10)
            base = (plain[places] * times).sum() + np.log10((all_texts + 1) / (n_tokens + n_different + 1))
            out.append((n_words + 1, int(times[count[places] > 0].sum()) + (all_texts > 0), base, score))
        n, n_known, base, score = zip(*out)
        return pa.table({
            "doc_id": texts.column("doc_id"), "learned": texts.column("learned"), "n_tokens": pa.array(n, pa.int64()),
            "n_known": pa.array(n_known, pa.int64()), "base_score": pa.array(base), "score": pa.array(score),
        })

    return by_block(texts.select("block", "doc_id", "learned", "n_words", "words"), values, judge, SCORED), n_tokens


def _stored(**columns) -> pa.RecordBatch:
    """Rows of the stored table; columns that are not given are null."""
    types = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [f.split() for f in STORED.split(", ")]
    size = len(columns["block"])
    arrays = [pa.array(columns[name], types[kind]) if name in columns else pa.nulls(size, types[kind]) for name, kind in fields]
    return pa.RecordBatch.from_arrays(arrays, [n for n, _ in fields])
