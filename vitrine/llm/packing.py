"""Packing token ids into sequences of one length by non-negative least squares.

A document longer than the window first fills whole sequences; what is left of
it is its tail.  All tails are packed by a plan made from their length
histogram, which has fewer entries than the window has tokens:

1. List shallow combinations: two or three lengths that fill a window exactly.
2. Solve how often to use each combination by non-negative least squares
   against the histogram, and round.
3. Pack the residual tails greedily, longest first, end to end: only these are
   cut, where a window is full.

The plan is a few thousand numbers; every document then finds its place from
its tail's length and its rank among equal lengths, without any shuffle of
groups, so a length that a third of all documents share is no hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import numbered
from vitrine.llm.tokens import encoder
from vitrine.plans.inputs import work_path

# Most frequent lengths from which combinations of three are made.
TRIPLE_LENGTHS = 48
SWEEPS = 60


def encoded(docs: DataFrame, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids) of every row: whole text and end id, as little-endian unsigned 32-bit ids."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):  # a few documents at a time: their ids are larger than their texts
                part = batch.slice(k, 256)
                ids = [found + end for found in encoder(tokenizer_file).encode(part.column(1).to_pylist())]
                counts = pa.array([len(i) // 4 for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    wanted = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return wanted.mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def combinations_filling(histogram: np.ndarray) -> np.ndarray:
    """Rows of up to three lengths (0: unused) of non-empty histogram entries that fill the window exactly."""
    window = len(histogram)
    present = np.flatnonzero(histogram)
    frequent = present[np.argsort(-histogram[present], kind="stable")][:TRIPLE_LENGTHS]
    a, b = np.meshgrid(frequent, frequent)
    rest = window - a - b
    some = rest > 0
    triples = np.stack([a[some], b[some], rest[some]], axis=1)
    pairs = np.stack([present, window - present, np.zeros_like(present)], axis=1)
    found = np.unique(np.sort(np.concatenate([pairs[present > 0], triples]), axis=1), axis=0)
    exists = np.append(histogram > 0, False)
    exists[0] = True
    return found[exists[found].all(axis=1)]


def repeat_counts(histogram: np.ndarray, combos: np.ndarray) -> np.ndarray:
    """Least-squares repeat counts, never negative, by coordinate descent."""
    left = histogram.astype(np.float64).copy()
    left[0] = 0
    counts = [0.0] * len(combos)
    columns = [[(int(v), float((c == v).sum())) for v in np.unique(c) if v] for c in combos]
    for _ in range(SWEEPS):
        moved = 0.0
        for k, column in enumerate(columns):
            step = max(sum(m * left[v] for v, m in column) / sum(m * m for _, m in column), -counts[k])
            if step:
                counts[k] += step
                moved = max(moved, abs(step))
                for v, m in column:
                    left[v] -= m * step
        if moved < 0.25:
            break
    return np.array(counts)


@dataclass
class Plan:
    """Where a tail goes, by its length and its rank among tails of that length."""

    window: int
    ranks: list[np.ndarray]  # per length: first rank of each run of places
    sequences: list[np.ndarray]  # per length and run: sequence of the first rank
    offsets: list[np.ndarray]  # per length and run: offset in the sequence
    planned: np.ndarray  # per length: tails that combinations take; the others are residual
    residual_at: np.ndarray  # per length: position of its first residual tail in the residual stream
    residual_sequence: int

    def place(self, length: int, rank: int) -> list[tuple[int, int, int, int]]:
        """Pieces (start in the tail, length, sequence, offset) of one tail."""
        if rank < self.planned[length]:
            run = int(np.searchsorted(self.ranks[length], rank, side="right")) - 1
            return [(0, length, int(self.sequences[length][run] + rank - self.ranks[length][run]), int(self.offsets[length][run]))]
        at = int(self.residual_at[length] + (rank - self.planned[length]) * length)
        sequence, offset = divmod(at, self.window)
        first = min(length, self.window - offset)
        pieces = [(0, first, self.residual_sequence + sequence, offset)]
        if first < length:
            pieces.append((first, length - first, self.residual_sequence + sequence + 1, 0))
        return pieces


def make_plan(histogram: np.ndarray) -> Plan:
    """Plan for tails of `histogram[length]` documents; the window is the histogram's length."""
    window = len(histogram)
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(window)]
    planned = np.zeros(window, dtype=np.int64)
    sequence = 0
    if left.any():
        combos = combinations_filling(left)
        wanted = np.rint(repeat_counts(left, combos)).astype(np.int64) if len(combos) else np.zeros(0, np.int64)
        for bound in (wanted, np.full(len(combos), np.iinfo(np.int64).max)):  # as solved, then as far as the rest goes
            for k in np.argsort(-wanted, kind="stable"):
                lengths = combos[k][combos[k] > 0]
                kinds, each = np.unique(lengths, return_counts=True)
                times = int(min(bound[k], (left[kinds] // each).min()))
                if times <= 0:
                    continue
                offset = 0
                for length in lengths.tolist():
                    runs[length].append((int(planned[length]), sequence, offset))
                    planned[length] += times
                    left[length] -= times
                    offset += length
                sequence += times
    stream = np.zeros(window, dtype=np.int64)  # longest first
    sizes = left * np.arange(window)
    stream[::-1] = np.cumsum(sizes[::-1]) - sizes[::-1]
    columns = [[np.array([r[k] for r in run], dtype=np.int64) for run in runs] for k in range(3)]
    return Plan(window, *columns, planned, stream, sequence)


def packed(tokens: DataFrame, window: int) -> DataFrame:
    """One row per piece of `tokens(doc_id, n_tokens, ids)`: where it lies and its ids.

    Columns: doc_id, start (the document's ids before it), length, doc_tokens,
    sequence_id, offset, ids (little-endian unsigned 32-bit).  Every id lies in
    one piece, sequences have no gaps, and all but the last are full.  Repeated
    rows are packed one by one; rows without ids give no piece.
    """
    spark = tokens.sparkSession
    path = work_path(spark, "token-ids")
    tokens.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)  # encoded once, read twice
    stored = spark.read.schema("doc_id long, n_tokens long, ids binary, row long").parquet(path)
    sizes = stored.select("row", (F.col("n_tokens") % window).alias("tail"), F.floor(F.col("n_tokens") / window).alias("full"))
    order = numbered(sizes, "tail", "row", total="full")
    histogram = np.zeros(window, dtype=np.int64)
    whole = 0
    for tail, n, full in order.groupBy("tail").agg(F.count(F.lit(1)), F.sum("full")).collect():  # at most `window` rows
        histogram[tail] = n
        whole += full
    first = np.cumsum(histogram) - histogram
    plan = make_plan(histogram)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            for k in range(0, len(batch), 256):
                rows = []
                for doc, n, ids, row_no, before in zip(*(c.to_pylist() for c in batch.slice(k, 256).columns)):
                    full, tail = divmod(n, window)
                    pieces = [(i * window, window, before + i, 0) for i in range(full)]
                    if tail:
                        places = plan.place(tail, row_no - int(first[tail]))
                        pieces += [(full * window + s, m, whole + q, o) for s, m, q, o in places]
                    rows += [(doc, s, m, n, q, o, ids[4 * s : 4 * (s + m)]) for s, m, q, o in pieces]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.binary() if name == "ids" else pa.int64()) for name, c in zip(names, zip(*rows))], names
                    )

    placed = stored.join(order.select("row", "row_no", "total_before"), "row")
    return placed.select("doc_id", "n_tokens", "ids", "row_no", "total_before").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
