"""Near-duplicate documents by SimHash fingerprints, compared through pivot distance tables.

Every text gets a 64-bit fingerprint of its word shingles.  Two fingerprints
link when at most `max_bits` bits differ.  Linked pairs are found in three steps:

1. Two linked fingerprints differ in at most `max_bits` of `max_bits + 2` bit
   blocks, so they agree on two blocks at least; only fingerprints that share
   two blocks are compared.
2. A table holds each fingerprint's Hamming distances to `PIVOTS` reference
   fingerprints.  By the triangle inequality a pair whose distances to any
   reference differ by more than `max_bits` cannot link and is discarded.
3. The bits of the surviving pairs are compared.

Equal fingerprints are compared once.  Groups of any size are split into tiles,
and a tile returns a spanning set of its links, never all pairs.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import buckets, connected_groups, saved
from vitrine.plans.inputs import work_path

PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
# Fingerprints of one group that are compared with each other in one tile.
TILE = 1_024


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: a bit is set if more than half of the shingle hashes have it; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    last = min(shingle_words, len(words)) - 1
    hashes = np.array([digest(joined[a : b - 1], 42) for a, b in zip(starts, ends[last:])], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 15):
        part = hashes[k : k + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, bits) of every row; bits is the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text)).alias("bits"))


def _spanning_links(tile: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of linked pairs that connect all that links within each tile."""
    table = np.bitwise_count(bits[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], tile))
    tile, bits, table = tile[order], bits[order], table[order]
    root = np.arange(len(bits))
    found: list[tuple[int, int]] = []
    left, step = np.arange(len(bits)), 0
    while True:
        step += 1
        left = left[left + step < len(bits)]
        right = left + step
        # Sorted by the first reference's distance: once a partner is too far, all later ones are.
        near = (tile[left] == tile[right]) & (table[right, 0] - table[left, 0] <= max_bits)
        left, right = left[near], right[near]
        if not len(left):
            break
        apart = root[left] != root[right]
        i, j = left[apart], right[apart]
        fits = (np.abs(table[i] - table[j]) <= max_bits).all(axis=1)
        i, j = i[fits], j[fits]
        linked = np.bitwise_count(bits[i] ^ bits[j]) <= max_bits
        if linked.any():
            for a, b in zip(i[linked].tolist(), j[linked].tolist()):
                while root[a] != a:
                    a = root[a]
                while root[b] != b:
                    b = root[b]
                if a != b:
                    root[max(a, b)] = min(a, b)
                    found.append((a, b))
            while (root[root] != root).any():
                root = root[root]
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return order[pairs[:, 0]], order[pairs[:, 1]]


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) links that connect all fingerprints of `prints(bits)`, distinct, within `max_bits` of each other.

    The links returned join fingerprints of one group; they may be the ends of
    a chain of links rather than a direct link.
    """
    edges = [round(64 * k / (max_bits + 2)) for k in range(max_bits + 3)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    both = [np.uint64(a | b).view(np.int64).item() for a, b in combinations(masks, 2)]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(m))) for k, m in enumerate(both)])
    keyed = prints.select("bits", F.explode(keys).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    # A group is cut into n parts by hash; a tile holds two parts (or one), so each pair meets in some tile.
    part = F.pmod(F.xxhash64("bits", F.lit(7)), F.col("parts"))
    shared = (
        keyed.join(sizes, "key")
        .withColumn("parts", F.ceil(F.col("size") / TILE))
        .withColumn("part", part)
        .select("bits", "key", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("bits", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("tile"))
    )
    shared = saved(shared)
    n = buckets(shared.count())

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        bits = group["bits"].to_numpy()
        i, j = _spanning_links(group["tile"].to_numpy(), bits.view(np.uint64), max_bits)
        return pd.DataFrame({"a": bits[i], "b": bits[j]})

    return shared.groupBy(F.pmod("tile", F.lit(n)).alias("bucket")).applyInPandas(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_bits: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs`.

    `component_id` is the smallest doc_id reachable over links of at most
    `max_bits` differing bits.  A null or wordless text has fingerprint zero,
    which links like any other.  Repeated rows give repeated results; a null
    doc_id takes part but is never a component's id unless it has no other.
    """
    prints = saved(with_fingerprints(docs, shingle_words, doc_id, text))
    first = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc")))
    groups = connected_groups(linked_fingerprints(first.select("bits"), max_bits)).withColumnRenamed("node", "bits")
    members = saved(groups.join(first, "bits"))
    smallest = members.groupBy("root").agg(F.min("first_doc").alias("group_doc"))
    grouped = members.join(smallest, "root").select("bits", "group_doc")
    ids = first.join(grouped, "bits", "left").select("bits", F.coalesce("group_doc", "first_doc").alias("component_id"))
    return prints.join(ids, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest doc_id, or any if none has one.

    Rows are told apart by a number of their own, so rows that repeat a doc_id
    or have none are judged by their texts like all others.
    """
    path = work_path(docs.sparkSession, "numbered-rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)  # stored, as a second run may number rows anew
    rows = docs.sparkSession.read.parquet(path)
    key = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")  # rows without a doc_id come last
    groups = near_duplicate_groups(rows.select(key.alias("key"), "text"), shingle_words, max_bits, doc_id="key")
    copies = groups.where("doc_id != component_id").select("doc_id._row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)
