"""Alignment of two tokenizers' tokens over the same bytes, and how often their ids go together.

A text's tokens of tokenizer A and of tokenizer B cover the same bytes.  Sorted
by start, a group of tokens ends where the next token starts at or behind the
largest end so far: there a token of both sides ends.  The A token and the B
token that end a group are linked, and links are counted over the whole corpus.

Both tokenizers split at a space that follows another character, so a text is
cut there, each different piece is aligned once, and each worker remembers the
pieces that it met lately.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text_blocks import ROWS_AT_ONCE, by_block, packed, text_blocks, unpacked
from vitrine.llm.tokens import _byte_characters, encoder
from vitrine.plans.inputs import work_path

_CUT = re.compile(r"(?<=[^ ])(?= )")
REMEMBERED = 48 << 20  # characters of pieces and their groups in one of two generations of a worker's memory

STORED = "block long, doc_id long, n_a long, n_b long, n_groups long, groups string, links binary, place int, a int, b int, n long"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"

_aligners: dict[tuple[str, str], "Aligner"] = {}


def groups_of(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group that each A token and each B token lies in; ranges must be in order on each side."""
    start, end = np.concatenate([a_start, b_start]), np.concatenate([a_end, b_end])
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    breaks = np.zeros(len(order), np.int64)
    breaks[1:] = start[order][1:] >= reached[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(breaks)
    return group[: len(a_start)], group[len(a_start) :]


class Aligner:
    """Aligns pieces of texts; a piece is (groups as text, linked ids as bytes, A tokens, B tokens), or None if bytes differ."""

    def __init__(self, a_file: str, b_file: str):
        from sentencepiece import SentencePieceProcessor

        self.a = encoder(a_file)
        self.b = SentencePieceProcessor(model_file=b_file)
        byte_of = {c: b for b, c in enumerate(_byte_characters())}
        size = self.a.tokenizer.get_vocab_size()
        self.a_bytes = [bytes(byte_of.get(c, 0) for c in self.a.tokenizer.id_to_token(i)) for i in range(size)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError(f"{b_file} joins words, so texts cannot be cut between them")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.space = self.b.piece_to_id("▁")
        self.a_size, self.b_size = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        most = max(len(self.a_bytes), len(self.b_bytes))
        self.written = [f"{mark}{i}" for mark in ",|;" for i in range(most)]
        self.most = most
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}
        self.stored = 0

    def _learn(self, pieces: list[str]) -> None:
        a_ids = [np.frombuffer(ids, "<u4") for ids in self.a.encode_pieces(pieces)]
        found = self.b.encode([p[1:] for p in pieces], num_threads=1)
        b_ids = [ids or [self.space] for ids in found]  # nothing is put before an empty text
        same = [
            b"".join(map(self.a_bytes.__getitem__, a.tolist())) == piece.encode() == b"".join(map(self.b_bytes.__getitem__, b))
            for piece, a, b in zip(pieces, a_ids, b_ids)
        ]
        if not all(same):
            self.known.update((piece, None) for piece, fits in zip(pieces, same) if not fits)
            pieces, a_ids, b_ids = ([x for x, fits in zip(side, same) if fits] for side in (pieces, a_ids, b_ids))
        if not pieces:
            return
        n_a, n_b = (np.array(list(map(len, side))) for side in (a_ids, b_ids))
        a, b = np.concatenate(a_ids).astype(np.int64), np.array(list(chain.from_iterable(b_ids)), np.int64)
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        a_group, b_group = groups_of(a_end - self.a_size[a], a_end, b_end - self.b_size[b], b_end)
        a_last, b_last = (np.append(group[1:] != group[:-1], True) for group in (a_group, b_group))
        links = ((a[a_last] << 32) | b[b_last]).astype("<i8").tobytes()
        # The tokens in writing order: group by group, A before B.  A mark goes before each token.
        ids, group = np.concatenate([a, b]), np.concatenate([a_group, b_group])
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, group))
        new_group, new_side = np.diff(group[order], prepend=-1) > 0, np.diff(side[order], prepend=0) > 0
        mark = np.where(new_group, 2, np.where(new_side, 1, 0))
        parts = list(map(self.written.__getitem__, (mark * self.most + ids[order]).tolist()))
        tokens = np.cumsum(n_a + n_b).tolist()
        groups = (a_group[np.cumsum(n_a) - 1] + 1).tolist()
        first, first_group = 0, 0
        for piece, last, last_group, x, y in zip(pieces, tokens, groups, n_a.tolist(), n_b.tolist()):
            text = "".join(parts[first:last])
            self.known[piece] = (text, links[8 * first_group : 8 * last_group], x, y)
            self.stored += len(text) + len(piece) + 200
            first, first_group = last, last_group

    def align(self, texts: list[str | None]) -> list[tuple[str, np.ndarray, int, int]]:
        """(groups as text, linked ids, number of A tokens, number of B tokens) of each whole text."""
        if self.stored > REMEMBERED:
            self.older, self.known, self.stored = self.known, {}, 0
        cut = [self._pieces(text) for text in texts]
        new = [p for p in set().union(*cut) if p not in self.known]
        for piece in new:
            if piece in self.older:
                self.known[piece] = found = self.older[piece]
                self.stored += 200 + len(piece) + len(found[0] if found else "")
        new = [p for p in new if p not in self.known]
        if new:
            self._learn(new)
        out = []
        for pieces in cut:
            found = list(map(self.known.__getitem__, pieces))
            if not found or None in found:
                out.append(("", np.zeros(0, np.int64), 0, 0))
                continue
            groups, links, n_a, n_b = zip(*found)
            out.append(("".join(groups)[1:], np.frombuffer(b"".join(links), "<i8"), sum(n_a), sum(n_b)))
        return out

    def _pieces(self, text: str | None) -> list[str]:
        if not text:
            return []
        text = " " + text
        if "  " in text or "\0" in text:
            return _CUT.split(text)
        return text.replace(" ", "\0 ").split("\0")[1:]


def aligner(a_file: str, b_file: str) -> Aligner:
    """The worker's aligner for two tokenizer files, loaded once per Python worker."""
    key = a_file, b_file
    if key not in _aligners:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _aligners[key] = Aligner(a_file, b_file)
    return _aligners[key]


def aligned(docs: DataFrame, a_file: str, b_file: str, hashed: bool = False) -> DataFrame:
    """Groups of both tokenizers' tokens in every whole text, with corpus-wide counts of its links.

    `a_file` is a byte-level BPE file of the `tokenizers` library, which reads a space and the text; `b_file` a
    SentencePiece model, which puts the space there itself.  `groups` lists ids as `a1,a2|b1;a3|b2,b3`, or with `hashed`
    their SHA-256.  A link counts as best if its B id has no other A id more often.  Texts that are null, empty, or that
    a tokenizer does not reproduce byte by byte have no tokens: zeros and an empty text.  Each row gives one row, repeated
    rows and null ids too; other columns of `docs` do not matter.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(a_file, b_file)
        for number, rows in text_blocks(batches):
            texts = rows.column("text").to_pylist()
            read = [found for k in range(0, len(texts), ROWS_AT_ONCE) for found in both.align(texts[k : k + ROWS_AT_ONCE])]
            pairs, place = np.unique(np.concatenate([r[1] for r in read]), return_inverse=True)
            ends = np.cumsum([len(r[1]) for r in read])
            groups = [hashlib.sha256(r[0].encode()).hexdigest() if hashed and r[0] else r[0] for r in read]
            yield _stored(
                block=pa.array([number] * len(read)), doc_id=rows.column("doc_id").combine_chunks(), groups=pa.array(groups),
                n_a=pa.array([r[2] for r in read]), n_b=pa.array([r[3] for r in read]), n_groups=pa.array([len(r[1]) for r in read]),
                links=pa.array([packed(p) for p in np.split(place, ends[:-1])], pa.binary()),
            )
            if len(pairs):
                yield _stored(
                    block=pa.array(np.full(len(pairs), number)), place=pa.array(np.arange(len(pairs), dtype=np.int32)),
                    a=pa.array((pairs >> 32).astype(np.int32)), b=pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), n=pa.array(np.bincount(place)),
                )

    def count(texts: pa.Table, values: pa.Table) -> pa.Table:
        known = np.zeros((2, len(values)), np.int64)
        known[:, values.column("place").to_numpy()] = values.column("count").to_numpy(), values.column("best").to_numpy()
        sums = []
        for links in texts.column("links").to_pylist():
            places, times = unpacked(links)
            sums.append((known[:, places] * times).sum(axis=1))
        count_sum, n_best = np.array(sums, np.int64).reshape(-1, 2).T
        out = texts.select(["doc_id", "n_a", "n_b", "n_groups"]).append_column("n_links", texts.column("n_groups"))
        out = out.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))
        return out.append_column("groups", texts.column("groups"))

    path = work_path(docs.sparkSession, "alignment")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, STORED).write.parquet(path)
    texts, linked = (docs.sparkSession.read.schema(STORED).parquet(path) for _ in range(2))
    texts = texts.where("place is null").select("block", "doc_id", "n_a", "n_b", "n_groups", "groups", "links")
    linked = linked.where("place is not null").select("block", "place", "a", "b", "n")
    counts = linked.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    return by_block(texts, linked.join(counts, ["a", "b"]).select("block", "place", "count", "best"), count, ALIGNED)


def _stored(**columns: pa.Array) -> pa.RecordBatch:
    """Rows of the stored table; columns that are not given are null."""
    types = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in STORED.split(", ")]
    size = len(columns["block"])
    return pa.RecordBatch.from_arrays(
        [columns[name].cast(types[kind]) if name in columns else pa.nulls(size, types[kind]) for name, kind in fields], [n for n, _ in fields]
    )
