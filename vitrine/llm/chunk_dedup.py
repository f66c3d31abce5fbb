"""Removing repeated passages by content-defined chunking.

A gear hash rolls over a text's bytes; a chunk ends wherever the hash of the last
16 bytes falls below a bound.  Chunk ends depend on nearby bytes only, so an
insertion shifts the chunks behind it without changing them.  Neighbouring chunks
that fill `min_bytes` make a passage, one from each chunk on, and passages are
compared over all documents by digest.  So only text that stands elsewhere in one
piece goes, not a row of phrases that stand in different places.  The document
with the smallest doc_id keeps a passage, later ones lose it, and so does a later
place in the same document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short, so that a repeated passage of 50 words still has a long run of whole chunks behind its edges.
MEAN_CHUNK = 16
GEAR = np.random.default_rng(256).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_ends(data: bytes) -> np.ndarray:
    """Ends of the chunks of `data`, the last at its end; empty for no bytes."""
    if not data:
        return np.zeros(0, np.int64)
    # gear[i] = sum of GEAR[byte i-k] << k, built by doubling the number of summed bytes
    gear = GEAR[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8):
        gear[shift:] = gear[shift:] + (gear[:-shift] << np.uint32(shift))
    ends = np.flatnonzero(gear < np.uint32(2**32 // MEAN_CHUNK)) + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def passages(data: bytes, ends: np.ndarray, min_bytes: int) -> list[tuple[int, int, int]]:
    """(signed 64-bit digest, start, end) of the passage that begins with each chunk: whole chunks up to `min_bytes` or more."""
    starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
    last = np.searchsorted(ends, starts + min_bytes)
    whole = last < len(ends)
    spans = zip(starts[whole].tolist(), ends[last[whole]].tolist())
    return [(xxhash.xxh3_64_intdigest(data[a:b]) - (1 << 63), a, b) for a, b in spans]


def repeated_spans(found: list[tuple[int, int, int]], seen: set[int]) -> list[tuple[int, int]]:
    """Byte spans of repeated passages: those in `seen`, and those that stand further up in the same text, apart from here."""
    first: dict[int, int] = {}
    spans: list[list[int]] = []
    for digest, start, end in found:
        if digest in seen or first.setdefault(digest, end) <= start:
            if spans and spans[-1][1] >= start:
                spans[-1][1] = end
            else:
                spans.append([start, end])
    return [(a, b) for a, b in spans]


def without_repeated_chunks(docs: DataFrame, min_bytes: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, n_bytes, n_removed, n_spans, kept_sha256) of every row, repeated passages removed from text.

    A null text counts as empty.  Rows without a doc_id keep what only other
    documents repeat; rows that repeat a doc_id count as one document.  Where a
    removal cuts a character in two, the stray bytes are dropped from text;
    the digest is that of the remaining bytes.
    """

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for t in batch.column(1).to_pylist():
                data = (t or "").encode("utf-8", "replace")
                digests = [digest for digest, *_ in passages(data, chunk_ends(data), min_bytes)]
                found.append(np.unique(np.array(digests, np.int64)))
            places = pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32))
            values = pa.array(np.concatenate([np.zeros(0, np.int64), *found]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(places, values)], ["doc_id", "chunks"])

    wanted = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    chunks = wanted.where("doc_id is not null").mapInArrow(chunk, "doc_id long, chunks array<long>").select("doc_id", F.explode("chunks").alias("chunk"))
    # Dealt by digest, so that both uses below read the same shuffled rows; they would filter nulls in different ways.
    chunks = chunks.where("doc_id is not null and chunk is not null").repartition("chunk")
    first = chunks.groupBy("chunk").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    seen = chunks.join(first.select("chunk", "first"), "chunk").where("doc_id != first").groupBy("doc_id").agg(F.collect_set("chunk").alias("seen"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            rows = []
            for doc, t, met in zip(*(c.to_pylist() for c in batch.columns)):
                data = (t or "").encode("utf-8", "replace")
                spans = repeated_spans(passages(data, chunk_ends(data), min_bytes), set(met or ()))
                cuts = [0, *(x for span in spans for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                rows.append((doc, kept.decode("utf-8", "ignore"), len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return wanted.join(seen, "doc_id", "left").mapInArrow(
        clean, "doc_id long, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
