"""Removing every byte of a long string that also starts somewhere else in the corpus.

All windows of `length` bytes are compared, but few one by one:

1. Each window has an anchor, a place chosen by its content.  Neighbouring
   windows with one anchor form a run; the run's bytes are its context.
2. A context that occurs twice is repeated as a whole.  A context whose anchor
   occurs nowhere else has no repeated window.
3. Only windows of the contexts left over, which share an anchor but differ
   somewhere, are compared: their suffixes are sorted by a merge sort that
   compares two suffixes in logarithmic time, by binary search for their common
   extension over prefix polynomial hashes.  Neighbours in that order that agree
   on `length` bytes are verified byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.chunk_dedup import GEAR
from vitrine.llm.tables import buckets, saved
from vitrine.plans.inputs import work_path

GRAM = 32  # bytes of an anchor
# Contexts with one anchor that are sorted in one task; the windows of more are counted as rows.
SORTED_TOGETHER = 20_000
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTES = np.random.default_rng(200).integers(0, 2**64, 256, dtype=np.uint64)


def anchor_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, last): windows first..last of `length` bytes start there and share the anchor ending at `anchor`.

    A window's anchor is the place of the smallest gear hash of 32 bytes within
    it, the leftmost on ties; it depends on the window's bytes only, so equal
    windows have equal anchors at equal offsets.
    """
    n = len(data)
    if n < length:
        none = np.zeros(0, np.int64)
        return none, none, none
    gear = GEAR[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8, 16):
        gear[shift:] = gear[shift:] + (gear[:-shift] << np.uint32(shift))
    # Smallest (hash, place) over sliding windows, by doubling the width covered.
    best = (gear[GRAM - 1 :].astype(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)) << np.uint64(32)
    best |= np.arange(GRAM - 1, n, dtype=np.uint64)
    width, covered = length - GRAM + 1, 1
    while covered * 2 <= width:
        best = np.minimum(best[:-covered], best[covered:])
        covered *= 2
    if covered < width:
        best = np.minimum(best[: len(best) - (width - covered)], best[width - covered :])
    anchor = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:] - 1, len(anchor) - 1)
    return anchor[first], first, last


def contexts(data: bytes, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(anchor digest, context digest, offset of the anchor, start, end) of each run of windows."""
    for anchor, first, last in zip(*(x.tolist() for x in anchor_runs(data, length))):
        gram = xxhash.xxh3_64_intdigest(data[anchor + 1 - GRAM : anchor + 1]) - (1 << 63)
        digest = xxhash.xxh3_64_intdigest(data[first : last + length], anchor - first) - (1 << 63)
        yield gram, digest, anchor - first, first, last + length


class PrefixHashes:
    """Polynomial hashes of any part of a buffer, and comparisons of its suffixes up to `length` bytes."""

    def __init__(self, buffer: np.ndarray, length: int):
        self.buffer, self.length = buffer, length
        inverse = np.uint64(pow(int(BASE), -1, 2**64))
        self.unshift = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(buffer), inverse)]), dtype=np.uint64)
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(0, len(buffer) - 1), BASE)]), dtype=np.uint64)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTES[buffer] * powers[: len(buffer)], dtype=np.uint64)])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes a and b, by binary search."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        sa, sb, ua, ub = self.sums[a], self.sums[b], self.unshift[a], self.unshift[b]
        for _ in range(self.length.bit_length()):
            middle = (low + high + 1) >> 1
            same = (self.sums[a + middle] - sa) * ua == (self.sums[b + middle] - sb) * ub
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before b; `ties` where they agree on `length` bytes."""
        common = self.common(a, b)
        at = np.minimum(common, self.length - 1)
        return np.where(common == self.length, ties, self.buffer[a + at] < self.buffer[b + at])


def merge_sorted(start: np.ndarray, group: np.ndarray, hashes: PrefixHashes) -> np.ndarray:
    """Suffix starts sorted within each group (equal neighbours in `group`), merging runs of doubling length."""
    start = start.copy()
    edge = np.flatnonzero(np.diff(group, prepend=group[:1] - 1))
    size = np.diff(np.append(edge, len(group)))
    first, size = np.repeat(edge, size), np.repeat(size, size)
    run = 1
    while True:
        active = np.flatnonzero(size > run)
        if not len(active):
            return start
        begin, end = first[active], first[active] + size[active]
        mine = (active - begin) // run
        right = mine % 2 == 1
        other = begin + np.where(right, mine - 1, mine + 1) * run  # the run to merge with
        low = np.minimum(other, end)
        stop = np.minimum(other + run, end)
        high, own = stop.copy(), start[active]
        while (searching := np.flatnonzero(low < high)).size:
            middle = (low[searching] + high[searching]) >> 1
            # An item of the right run goes behind equal ones of the left run.
            passed = hashes.before(start[middle], own[searching], right[searching])
            low[searching] = np.where(passed, middle + 1, low[searching])
            high[searching] = np.where(passed, high[searching], middle)
        place = begin + (mine - right) * run + (active - begin - mine * run) + (low - np.minimum(other, end))
        start[place] = own
        run *= 2


def repeated_windows(table: pd.DataFrame, length: int) -> pd.DataFrame:
    """(context, at): window starts within the contexts of `table` that another context with their anchor has too."""
    data = table["bytes"].tolist()
    sizes = np.array([len(d) for d in data])
    base = np.cumsum(sizes) - sizes
    windows = sizes - length + 1
    owner = np.repeat(np.arange(len(data)), windows)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    anchor = pd.factorize(table["anchor"])[0]
    # Equal windows have their anchor at equal offsets.
    group = anchor[owner] * (2 * length) + (at - table["offset"].to_numpy()[owner] + length)
    order = np.argsort(group, kind="stable")
    owner, at, group = owner[order], at[order], group[order]
    shared = np.zeros(len(group), bool)
    same = group[1:] == group[:-1]
    shared[1:] |= same
    shared[:-1] |= same
    owner, at, group = owner[shared], at[shared], group[shared]
    if not len(owner):
        return pd.DataFrame({"context": np.zeros(0, np.int64), "at": np.zeros(0, np.int32)})
    buffer = np.frombuffer(b"".join(data), np.uint8)
    hashes = PrefixHashes(buffer, length)
    start = merge_sorted(base[owner] + at, group, hashes)
    near = np.flatnonzero(group[1:] == group[:-1])
    near = near[hashes.common(start[near], start[near + 1]) == length]
    views = np.lib.stride_tricks.sliding_window_view(buffer, length)
    found = np.zeros(len(start), bool)
    for k in range(0, len(near), 20_000):  # hashes may collide, bytes do not
        some = near[k : k + 20_000]
        some = some[(views[start[some]] == views[start[some + 1]]).all(axis=1)]
        found[some] = found[some + 1] = True
    start = start[found]
    owner = np.searchsorted(base, start, side="right") - 1
    return pd.DataFrame({"context": table["context"].to_numpy()[owner], "at": (start - base[owner]).astype(np.int32)})


def _spans(starts: list[int], length: int) -> list[list[int]]:
    """Byte spans that windows starting at `starts` (sorted) cover."""
    spans: list[list[int]] = []
    for a in starts:
        if spans and a <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], a + length)
        else:
            spans.append([a, a + length])
    return spans


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def without_repeated_strings(docs: DataFrame, length: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans, kept_sha256) of every row; `kept` is the remaining bytes.

    Bytes covered by a string of `length` bytes that also starts elsewhere, in
    the same text or another, are removed, every copy of them; strings are judged
    on the input.  A null text counts as empty; repeated rows repeat each other.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for t in batch.column(1).to_pylist():
                runs: dict[tuple[int, int], int] = {}
                for gram, context, *_ in contexts(_bytes(t), length):
                    runs[gram, context] = runs.get((gram, context), 0) + 1
                found.append([{"anchor": g, "context": c, "times": n} for (g, c), n in runs.items()])
            kind = pa.list_(pa.struct([("anchor", pa.int64()), ("context", pa.int64()), ("times", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["row", "runs"])

    path = work_path(spark, "contexts")
    schema = "row long, runs array<struct<anchor: long, context: long, times: int>>"
    rows.select("row", "text").mapInArrow(digest, schema).write.parquet(path)
    runs = spark.read.schema(schema).parquet(path).selectExpr("row", "inline(runs)")

    # Anchors that occur once have no partner; most do.
    anchors = runs.groupBy("anchor").agg(F.sum("times").alias("n"), F.min("context").alias("lo"), F.max("context").alias("hi")).where("n > 1")
    recurring = saved(runs.join(anchors.selectExpr("anchor", "lo != hi as mixed"), "anchor").select("row", "anchor", "context", "times", "mixed"))
    kinds = recurring.where("mixed").groupBy("anchor", "context").agg(F.sum("times").alias("n"), F.min("row").alias("row"))
    crowds = kinds.groupBy("anchor").agg(F.min("n").alias("least"), F.count(F.lit(1)).alias("kinds")).where("least = 1")
    asked = saved(kinds.join(crowds, "anchor").select("row", "context", (F.col("kinds") > SORTED_TOGETHER).alias("crowded"), F.col("n").alias("times")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "context", "offset", "bytes"]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        for batch in batches:
            found = []
            for t, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                left, data = set(wanted), _bytes(t)
                for gram, context, offset, a, b in contexts(data, length):
                    if context in left:
                        left.discard(context)
                        found.append((gram, context, offset, data[a:b]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    def pieces(of: DataFrame) -> DataFrame:
        """The bytes of contexts, cut from one row each; with the columns of the last join, so that texts are shuffled once."""
        wanted = of.groupBy("row").agg(F.collect_set("context").alias("wanted"))
        return rows.join(wanted, "row").select("doc_id", "text", "row", "wanted").mapInArrow(cut, "anchor long, context long, offset int, bytes binary")

    few = asked.where("not crowded")
    n = buckets(few.count(), 2_000)
    compared = pieces(few).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(n)).alias("bucket")).applyInPandas(
        lambda part: repeated_windows(part, length), "context long, at int"
    )
    # Under a crowded anchor every window is a row, so that its copies are counted over all tasks.
    starts = F.explode(F.sequence(F.lit(0), F.length("bytes") - length))
    windows = pieces(asked.where("crowded")).select("context", "bytes", starts.alias("at"))
    windows = windows.select("context", "at", F.sha2(F.expr(f"substring(bytes, at + 1, {length})"), 256).alias("window"))
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counted = windows.join(again, "window").select("context", "at")

    parts = compared.unionByName(counted).groupBy("context").agg(F.sort_array(F.collect_set("at")).alias("starts"))
    single = asked.where("times = 1").select("row", "context").join(parts, "context").select("row", "context", "starts")
    whole = recurring.groupBy("context").agg(F.sum("times").alias("n")).where("n > 1")
    whole = recurring.join(whole, "context").select("row", "context", F.lit(None).cast("array<int>").alias("starts"))
    marks = whole.distinct().unionByName(single).groupBy("row").agg(F.collect_list(F.struct("context", "starts")).alias("marks"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            out = []
            for doc, t, found in zip(*(c.to_pylist() for c in batch.columns)):
                data, windows_at = _bytes(t), []
                if found:
                    marked = {m["context"]: m["starts"] for m in found}
                    for _, context, _, a, b in contexts(data, length):
                        if context in marked:
                            starts = marked[context]
                            windows_at += range(a, b - length + 1) if starts is None else [a + s for s in starts]
                spans = _spans(windows_at, length)
                edges = [0, *(x for span in spans for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((doc, kept, len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return rows.join(marks, "row", "left").select("doc_id", "text", "marks").mapInArrow(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
